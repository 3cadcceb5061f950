"""Test that reading and cleaning large input files in splits matches processing them in full.

All test data, including the corrupt files, is synthetic.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import write_files, make_workbook
from tidyloom.sources.decoders import DECODING_ERRORS, decode_csv
from tidyloom.sources.files import decode_any_size, read_folder
from tidyloom.sources.formats import read_csv
from tidyloom.sources.records import RecordSplitter

FILLER_ROWS = "".join(f"{i},{i % 7}\n" for i in range(40))
EDGE_CASE_ROWS = (
    '5" pipe,lone\rreturn\n\nshort\r\n"a\n",\n"\n"",x\n",5"\n",\n","'
    + FILLER_ROWS
    + '"\n'
)
FILE_CONTENTS = {
    "plain.csv": f"id,t\n{FILLER_ROWS * 3}",
    "_odd 名 %20#.CSV": "\N{BYTE ORDER MARK}"
    + "\r\n" * 70
    + f'"i\nd",t\n{FILLER_ROWS}{EDGE_CASE_ROWS}{FILLER_ROWS}{EDGE_CASE_ROWS}last,NA',
    "late text.csv": "id,t\n"
    + "".join(f"{'0' * (day % 3)}7,{day}\n" for day in range(50))
    + "8,noon",
    "one id.csv": "id,t\n"
    + "".join(f"{'0' * (day // 20)}7,{day}\n" for day in range(60)),
    "no ids.csv": "id,t\n" + "".join(f"NA,{day}\n" for day in range(60)),
    "typo.csv": f"ID,t\n{FILLER_ROWS}",
    "header.csv": "id,t" + "\n" * 300,
    "blank.csv": "\n" * 300,
    "unclosed.csv": f'id,t\n{FILLER_ROWS}1,"open\n{FILLER_ROWS}',
    "overlong.csv": f"id,t\n{FILLER_ROWS}1,2,3\n",
    "latin.csv": f"id,t\n{FILLER_ROWS}é,1\n".encode("latin-1"),
    "records.json": str([{"id": i, "t": i % 2} for i in range(20)]).replace("'", '"'),
    "sheet.xlsx": make_workbook("<row><c><v>1</v></c></row>" * 3),
    "scan.tif": bytes(range(256)) * 3,
    "small.csv": "id,t\n1,2\n",
}


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("deliveries") / "in [1]", FILE_CONTENTS)


@pytest.fixture(params=["on_disk", "as_values"])
def read_inbox(spark, inbox, request):
    """Return a reader that loads the folder with the current size limits, or returns all file bytes in a DataFrame."""

    def read():
        return read_folder(spark, inbox, roles={"*": ("id", "t")})

    inline_df = read().drop("file_size", "file_path")
    return read if request.param == "on_disk" else lambda: inline_df


def try_decode_csv(content):
    try:
        return decode_csv(content)
    except DECODING_ERRORS:
        return None


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["a", ",", "\n", "\r\n", "\r", '"', '""', '"x\ny"', '"\n"\n', "﻿", "é"]
        ),
        max_size=25,
    ),
    st.sampled_from(["", "a,b,c,d,e,f\n", '﻿\n"a\n",b,c,d\r\n']),
    st.integers(3, 12),
)
def test_split_decode_matches_full_decode(tokens, header, split_size):
    content = (header + "".join(tokens)).encode()
    splitter = RecordSplitter(True, split_size, 1000)
    ranges = splitter.ranges(file := pa.BufferReader(content))
    splits = [
        try_decode_csv(splitter.read(file, ranges[0][0], *bounds)[0])
        for bounds in ranges
    ]
    if (expected := try_decode_csv(content)) is None:
        assert None in splits
    else:
        assert {tuple(split.names) for split in splits} == {tuple(expected.names)}
        assert [row for split in splits for row in split.rows] == expected.rows


@pytest.mark.parametrize("record", ["x" * 30, '"' + "x\n" * 14 + '"'])
def test_max_record_length_is_independent_of_split_boundaries(record):
    file = pa.BufferReader(f"k\n1\n22\n{record}\n3\n".encode())
    for split_size in range(3, 50):
        for max_record_bytes, is_rejected in ((30, False), (29, True)):
            splitter = RecordSplitter(True, split_size, max_record_bytes)
            assert (
                any(
                    splitter.read(file, 0, *bounds)[1]
                    for bounds in splitter.ranges(file)
                )
                == is_rejected
            )


def make_panel_with_gaps(seed):
    """Build an unsorted panel with gaps spanning several splits and one entity whose x values are all null."""
    rng = np.random.default_rng(seed)
    df = pd.DataFrame(
        {
            "id": np.repeat(["a", "b", "c"], [150, 10, 40]),
            "t": range(200),
            "x": rng.gamma(2, 9, 200),
        }
    )
    df.loc[[*range(12), *range(60, 90), *range(148, 162)], "x"] = None
    return df.assign(
        zone=rng.choice(["n", "s", None], 200, p=[0.45, 0.45, 0.1])
    ).sample(frac=1, random_state=seed)
