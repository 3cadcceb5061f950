"""Synthetic training pages for users without labelled data, built from crawled text and random site layouts.

Article and boilerplate text are sampled from the same words, so a model can only distinguish them by structure.
Layouts vary between semantic tags, descriptive class names and opaque class names.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from html import escape
from random import Random

from tidyloom.llm.html.dom import LABEL_ATTRIBUTE

# Maps each page component to its semantic tag and common class names.
_LAYOUT_COMPONENTS = {
    "page": ("div", "container wrapper page layout row has-sidebar"),
    "main": ("main", "main content primary main-content col"),
    "article": ("article", "post article story entry content"),
    "body": ("div", "entry-content article-body text prose"),
    "header": ("header", "header site-header masthead top"),
    "menu": ("nav", "nav menu navbar breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar side widget rail related popular"),
    "footer": ("footer", "footer site-footer legal bottom"),
    "notice": ("div", "cookie-banner notice consent alert newsletter"),
    "advert": ("div", "ad advert sponsored promo ad-slot"),
    "byline": ("div", "byline meta author date"),
    "share": ("div", "share social tags"),
    "comments": ("section", "comments responses discussion comment-list"),
    "comment": ("article", "comment reply item"),
    "reply": ("div", "comment-body text content"),
}
# Heading words used to build section ids. Several also appear in boilerplate class names.
_HEADING_WORDS = "results methods background summary side related social legal search response discussion top more"
_NAMING_STYLES = ("semantic", "telling", "opaque", "bare")
_AUTHOR_TEMPLATES = (
    "<div>{}</div>",
    "<b>{}</b>",
    "<h4>{}</h4>",
    '<a href="/">{}</a>',
    "<p>{}</p>",
    "",
)


def _wrap_main_content(start_tag: str, content: str) -> str:
    return f'<{start_tag} {LABEL_ATTRIBUTE}="1">{content}</{start_tag.split()[0]}>'


class _PageGenerator:
    def __init__(self, words: list[str], seed: int) -> None:
        self._words, self._random = words, Random(seed)
        self._naming = self._random.choices(_NAMING_STYLES, (3, 3, 3, 1))[0]
        self._openings: dict[str, tuple[str, str]] = {}

    def maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._random.random() < probability else ""

    def several(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def text(self, min_words: int, max_words: int) -> str:
        n_words = int(
            math.exp(self._random.uniform(math.log(min_words), math.log(max_words + 1)))
        )
        start = self._random.randrange(len(self._words))
        return escape(
            " ".join(
                self._words[(start + offset) % len(self._words)]
                for offset in range(n_words)
            )
        )

    def sentences(self, min_words: int, max_words: int) -> str:
        return self.text(min_words, max_words) + self.maybe(
            0.12, lambda: f" {self.link(4)} {self.text(1, 20)}"
        )

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.text(1, max_words)}</a>'

    def part(self, component: str, content: str) -> str:
        if component not in self._openings:
            tag, classes = _LAYOUT_COMPONENTS[component]
            naming_style = (
                self._naming
                if self._random.random() < 0.8
                else self._random.choice(_NAMING_STYLES)
            )
            class_attribute = f' class="{self._random.choice(classes.split())}"'
            self._openings[component] = {
                "semantic": (tag, class_attribute if tag in ("div", "section") else ""),
                "telling": ("div", class_attribute),
                "opaque": (
                    self._random.choice(["div"] * 5 + ["section"]),
                    f' class="x{self._random.randrange(999)}"',
                ),
                "bare": ("div", ""),
            }[naming_style]
        tag, attributes = self._openings[component]
        return f"<{tag}{attributes}>{content}</{tag}>"

    def links(self, max_words: int = 2) -> str:
        if self._random.random() < 0.6:
            return (
                "<ul>"
                + self.several(2, 5, lambda: f"<li>{self.link(max_words)}</li>")
                + "</ul>"
            )
        separator = self._random.choice([" ", " | ", " &gt; "])
        return self.several(2, 7, lambda: self.link(max_words) + separator)

    def blurb(self, min_words: int, max_words: int) -> str:
        return self._random.choice(["<p>{}</p>", "{}"]).format(
            self.sentences(min_words, max_words)
        )

    def heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self._random.randint(2, 4), self.text(1, 4))

    def menu(self) -> str:
        return self.part("menu", self.links())

    def advert(self) -> str:
        variants = [self.blurb(3, 30), self.link(9), self.blurb(4, 25) + self.link()]
        return self.part("advert", self._random.choice(variants))

    def inline_advert(self) -> str:
        tag = self._random.choice(["span", "ins", "a"])
        css_class = self._random.choice(["ad", "advert", "sponsored"])
        advert = f'<{tag} class="{css_class}" {LABEL_ATTRIBUTE}="0">{self.text(1, 25)}</{tag}>'
        return f" {advert} {self.maybe(0.7, lambda: self.text(3, 60))}"

    def notice(self) -> str:
        return self.part(
            "notice",
            self.blurb(8, 50)
            + self._random.choice(["", self.link(), "<button>OK</button>"]),
        )

    def form(self) -> str:
        fields = (
            f"<label>{self.text(1, 3)}</label><input><button>{self.text(1, 2)}</button>"
        )
        return f"<form>{self.maybe(0.3, self.heading)}{self.maybe(0.6, lambda: self.blurb(5, 30))}{fields}</form>"

    def share(self) -> str:
        return self.part(
            "share", self.maybe(0.4, lambda: self.text(1, 2) + ": ") + self.links()
        )

    def byline(self) -> str:
        return self.part("byline", f"{self.text(1, 5)} {self.maybe(0.5, self.link)}")

    def sidebar(self) -> str:
        def make_teaser() -> str:
            return f"<div><h3>{self.link(8)}</h3><p>{self.sentences(8, 40)}</p></div>"

        builders = [
            lambda: self.links(9),
            lambda: self.several(1, 3, make_teaser),
            lambda: f"<p>{self.sentences(15, 90)}</p>",
        ]
        widgets = self.several(
            1,
            2,
            lambda: self.maybe(0.7, self.heading) + self._random.choice(builders)(),
        )
        return self.part("sidebar", widgets)

    def comments(self) -> str:
        author_template = self._random.choice(_AUTHOR_TEMPLATES)
        reply_link = self.maybe(0.4, self.link)
        use_list, wrap_body = (self._random.random() < 0.3 for _ in range(2))

        def make_comment() -> str:
            body = self.several(1, 2, lambda: f"<p>{self.sentences(4, 120)}</p>")
            content = (
                author_template.format(self.text(1, 4))
                + (self.part("reply", body) if wrap_body else body)
                + reply_link
            )
            return f"<li>{content}</li>" if use_list else self.part("comment", content)

        thread = ("<ol>{}</ol>" if use_list else "{}").format(
            self.several(1, 5, make_comment)
        )
        return self.part(
            "comments",
            self.maybe(0.7, self.heading) + thread + self.maybe(0.3, self.form),
        )

    def footer(self) -> str:
        legal = self.maybe(0.6, lambda: "© ") + self.sentences(3, 50)
        return self.part(
            "footer",
            self.maybe(0.5, self.links)
            + self._random.choice([legal, f"<p>{legal}</p>"]),
        )

    def prose(self, paragraph_tag: str) -> str:
        """Generate an article block: usually a paragraph, sometimes a subheading, list, quote, code block or table."""

        def make_items() -> str:
            return self.several(2, 4, lambda: f"<li>{self.sentences(2, 40)}</li>")

        def make_rows() -> str:
            return self.several(
                1,
                3,
                lambda: f"<tr><td>{self.text(1, 4)}</td><td>{self.text(1, 12)}</td></tr>",
            )

        block_builders = {
            "h2": lambda: self.text(1, 9),
            "h3": lambda: self.text(1, 9),
            "ul": make_items,
            "ol": make_items,
            "table": make_rows,
            "blockquote": lambda: self.blurb(5, 80),
            "pre": lambda: self.text(5, 60),
        }
        if self._random.random() < 0.2:
            tag = self._random.choice(list(block_builders))
            return _wrap_main_content(tag, block_builders[tag]())
        length_range = self._random.choice([(1, 20), (10, 160), (10, 160)])
        text = self.maybe(0.03, lambda: "© ") + self.sentences(*length_range)
        return _wrap_main_content(
            paragraph_tag, text + self.maybe(0.04, self.inline_advert)
        )

    def article(self, headline: str) -> str:
        paragraph_tag = self._random.choice(
            ["p"] * 6 + ['p class="x1"', "div", 'div class="x2"']
        )
        widget_builders = [
            self.advert,
            self.advert,
            self.share,
            self.form,
            self.sidebar,
        ]
        has_widgets = self._random.random() < 0.4

        def make_widget() -> str:
            return self._random.choice(widget_builders)()

        def make_passage(max_blocks: int) -> str:
            return self.several(
                1,
                max_blocks,
                lambda: self.prose(paragraph_tag)
                + self.maybe(0.12 * has_widgets, make_widget),
            )

        def make_ending() -> str:
            return make_passage(2)

        def make_section() -> str:
            anchor = "-".join(
                self._random.sample(_HEADING_WORDS.split(), self._random.randint(1, 2))
            )
            return f'<section id="{anchor}">{_wrap_main_content("h2", self.text(1, 4)) * has_headings}{make_passage(3)}</section>'

        has_headings = self._random.random() < 0.7
        body_builders = [
            lambda: make_passage(3),
            lambda: make_passage(12),
            lambda: self.part("body", make_passage(10)),
            lambda: self.several(
                2,
                3,
                lambda: self.part("body", make_passage(4))
                + self.maybe(0.4, make_widget),
            ),
            lambda: self.several(2, 3, lambda: f"<section>{make_passage(4)}</section>"),
            lambda: self.maybe(0.7, lambda: make_passage(3))
            + self.several(1, 3, make_section)
            + self.maybe(0.3, make_ending),
            lambda: _wrap_main_content(
                "div", self.several(1, 8, lambda: self.sentences(10, 150) + "<br>")
            ),
        ]
        body = self._random.choices(body_builders, (2, 6, 4, 2, 1, 3, 1))[0]()
        header = self.maybe(
            0.85,
            lambda: _wrap_main_content(
                self._random.choice(["h1", "h1", "h1", "h2"]), headline
            ),
        )
        header += self.maybe(0.3, self.byline)
        header = self.maybe(0.15, lambda: self.part("header", header)) or header
        footer = (
            self.maybe(0.25, self.share)
            + self.maybe(0.1, self.footer)
            + self.maybe(0.1, self.comments)
        )
        if self._random.random() < 0.2:
            return header + self.part("article", body + footer)
        return self.part("article", header + body + footer)

    def page(self) -> str:
        headline = self.text(1, 12)
        site_name = self.text(1, 2)
        logo = self._random.choice(
            ['<a href="/">{}</a>', "<div>{}</div>", "<h1>{}</h1>"]
        ).format(site_name)
        banner = (
            logo
            + self.maybe(0.4, lambda: f"<p>{self.text(3, 14)}</p>")
            + self.maybe(0.5, self.menu)
        )
        top_blocks = [
            self.maybe(0.6, lambda: self.part("header", banner)),
            self.maybe(0.7, self.menu),
        ]
        top_blocks += [self.maybe(0.3, self.notice), self.maybe(0.4, self.advert)]
        self._random.shuffle(top_blocks)
        trailing_blocks = [
            self.maybe(0.45, self.comments),
            self.maybe(0.2, self.sidebar),
            self.maybe(0.2, self.advert),
        ]
        self._random.shuffle(trailing_blocks)
        article = self.maybe(
            0.97, lambda: self.article(headline) + "".join(trailing_blocks)
        )
        main = self.maybe(0.2, self.menu) + article + self.maybe(0.15, self.form)
        columns = [
            self.maybe(0.6, lambda: self.part("main", main)) or main,
            self.maybe(0.55, self.sidebar),
        ]
        self._random.shuffle(columns)
        templates = [
            "{}{}",
            self.part("page", "{}{}"),
            "<table><tr><td>{}</td><td>{}</td></tr></table>",
        ]
        columns_html = self._random.choices(templates, (5, 4, 1))[0].format(*columns)
        body = (
            "".join(top_blocks)
            + columns_html
            + self.maybe(0.9, self.footer)
            + self.maybe(0.2, self.notice)
        )
        body = self._random.choices(
            ["{}", self.part("page", "{}"), "<form>{}</form>"], (20, 8, 1)
        )[0].format(body)
        body = (
            self.maybe(0.03, lambda: self.several(1, 3, lambda: self.prose("p")))
            or body
        )
        title = self._random.choice(
            [headline, headline, f"{headline} | {site_name}", site_name]
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"


def generate_page(source_text: str, seed: int) -> str:
    """Generate a labelled HTML page from ``source_text``, which must contain at least one word.

    The same seed produces the same layout.
    """
    return _PageGenerator(source_text.split(), seed).page()
