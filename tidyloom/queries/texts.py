"""Text queries: tokenization, word statistics, sentiment analysis and feature extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyloom.functions.text import clean_text
from tidyloom.operators.text import (
    components,
    new_words,
    segment,
    sentiment,
    vectors,
    weights,
    word_lists,
    words,
)
from tidyloom.operators.text.sentiment import SentimentModel
from tidyloom.operators.text.words import Language
from tidyloom.plans import word_tables
from tidyloom.queries.tables import load, output_folder
from tidyloom.runtime import materialize
from tidyloom.sources.formats import write_parquet


def _load_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "text_docs")


def _load_word_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, data_dir, "word_list_lines").filter(F.col("list_name") == name)


def load_language(
    spark: SparkSession, data_dir: str, *, with_user_dictionary: bool = False
) -> Language:
    user_dictionary = (
        _load_word_list(spark, data_dir, "user_dict") if with_user_dictionary else None
    )
    return Language.load(
        load(spark, data_dir, "lexicon_entries"),
        _load_word_list(spark, data_dir, "stop_words"),
        user_dictionary,
    )


def _load_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts(
        _load_docs(spark, data_dir), load_language(spark, data_dir)
    )


def _train_sentiment_model(
    spark: SparkSession, data_dir: str, language: Language, output: str
) -> SentimentModel:
    return SentimentModel.train(
        load(spark, data_dir, "rated_reviews"), language, f"{output}/sentiment_model"
    )


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every character other than Han characters and ASCII letters with a space in each document."""
    return _load_docs(spark, data_dir).select(
        "doc_id", clean_text("body").alias("clean_text")
    )


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the built-in and user-defined stop words used by the text jobs."""
    return word_lists.stop_words(spark, _load_word_list(spark, data_dir, "stop_words"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document in reading order, segmenting runs of Han characters with the lexicon."""
    return segment.tokenize(
        _load_docs(spark, data_dir),
        segment.Segmenter(load(spark, data_dir, "lexicon_entries")),
    )


def tokenize_user_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``tokenize``, but first apply the user dictionary to add, reweight and remove lexicon entries."""
    language = load_language(spark, data_dir, with_user_dictionary=True)
    return segment.tokenize(_load_docs(spark, data_dir), language.segmenter)


def token_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens with their positions, excluding stop words and tokens shorter than two characters."""
    return words.extract_filtered_words(
        _load_docs(spark, data_dir), load_language(spark, data_dir)
    )


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write per-document word counts, excluding stop words."""
    language = load_language(spark, data_dir)
    output = output_folder(spark, "word_frequency")
    return word_tables.run_word_counts(_load_docs(spark, data_dir), language, output)


def word_frequency_user_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``word_frequency``, but first apply the user dictionary to the lexicon."""
    language = load_language(spark, data_dir, with_user_dictionary=True)
    output = output_folder(spark, "word_frequency_user_dict")
    return word_tables.run_word_counts(_load_docs(spark, data_dir), language, output)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 200 most frequent words with their relative weights, for use in a word cloud."""
    return words.top_words(_load_word_counts(spark, data_dir))


def pos_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary, including user terms, with each word's part-of-speech tag and total count."""
    language = load_language(spark, data_dir, with_user_dictionary=True)
    occurrences = words.extract_filtered_words(_load_docs(spark, data_dir), language)
    vocabulary = occurrences.groupBy("word").agg(F.count("*").alias("total_freq"))
    return words.tag_words(vocabulary, language).select("word", "pos", "total_freq")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each distinct word in each document."""
    return weights.tfidf(
        _load_docs(spark, data_dir), _load_word_counts(spark, data_dir)
    ).select("doc_id", "word", "tfidf")


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords of each Latin-script document, ranked by TF-IDF using actual term counts."""
    docs = load(spark, data_dir, "documents").withColumnRenamed("text", "body")
    return weights.keywords(docs, words.latin_word_counts(docs))


def sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words in each document that match the built-in positive and negative word lists."""
    docs = _load_docs(spark, data_dir)
    language = load_language(spark, data_dir)
    return sentiment.lexicon_counts(docs, words.word_counts(docs, language), language)


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the rated reviews, then predict each document's probability of being positive."""
    docs = _load_docs(spark, data_dir)
    language = load_language(spark, data_dir)
    model = _train_sentiment_model(
        spark, data_dir, language, output_folder(spark, "sentiment_score")
    )
    return sentiment.model_scores(docs, words.word_counts(docs, language), model)


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document positive, neutral or negative from its sentiment words, using the model to break ties."""
    docs = _load_docs(spark, data_dir)
    language = load_language(spark, data_dir)
    model = _train_sentiment_model(
        spark, data_dir, language, output_folder(spark, "sentiment_label")
    )
    return sentiment.label_documents(
        docs, words.word_counts(docs, language), language, model
    )


def firm_sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate document sentiment into per-firm features and write the enriched firm table."""
    language = load_language(spark, data_dir)
    output = output_folder(spark, "firm_sentiment_features")
    firms = load(spark, data_dir, "firm_survey")
    model = _train_sentiment_model(spark, data_dir, language, output)
    enriched = word_tables.add_sentiment_features(
        firms, _load_docs(spark, data_dir), "firm_id", language, model
    )
    return write_parquet(enriched, f"{output}/table").select(
        "response_id",
        "firm_id",
        "n_docs",
        "n_positive",
        "n_neutral",
        "n_negative",
        "net_sentiment",
    )


def annotated_word_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each document's words with frequency, POS tag, TF-IDF and document sentiment, and write the result."""
    reviews = load(spark, data_dir, "rated_reviews")
    output = output_folder(spark, "annotated_word_tables")
    return word_tables.run_annotation(
        _load_docs(spark, data_dir), load_language(spark, data_dir), reviews, output
    )


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as a sparse word count vector and write the indexed vocabulary."""
    counts = materialize(_load_word_counts(spark, data_dir), "counts")
    path = f"{output_folder(spark, 'document_vectors')}/vocabulary"
    return vectors.count_vectors(
        _load_docs(spark, data_dir),
        counts,
        write_parquet(vectors.index_vocabulary(counts), path),
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each document's TF-IDF vector to twenty dense features and write the term loadings."""
    docs = _load_docs(spark, data_dir)
    terms = materialize(weights.with_terms(_load_word_counts(spark, data_dir)), "terms")
    path = f"{output_folder(spark, 'document_components')}/directions"
    loadings = write_parquet(components.fit_directions(terms, docs.count()), path)
    return components.project_documents(docs, terms, loadings)


def segment_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary Han words with their counts and inferred POS tags, ready to add to the lexicon."""
    return new_words.find_new_words(
        _load_docs(spark, data_dir), load(spark, data_dir, "lexicon_entries")
    )
