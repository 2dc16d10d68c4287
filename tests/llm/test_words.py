import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptide.llm.words import PUNCTUATION_TABLE, WHITESPACE_TABLE, Words
from shoptide.llm.workers import iter_slices, with_text_fields
from tests.llm.made_up import texts

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAzZ09 \t\n\v.-_\x00\x7fÉ漢 ", max_size=40), max_size=6
)


@given(
    TEXTS_STRATEGY,
    st.sampled_from(
        [
            (WHITESPACE_TABLE, rb"[^ \t-\r]+"),
            (PUNCTUATION_TABLE, rb"[a-z0-9\x80-\xff]+"),
        ]
    ),
)
def test_tokenization_matches_regex(values, split_mode):
    split_table, pattern = split_mode
    words = Words(texts("sliced off", *values)[1:], split_table)
    expected = [re.findall(pattern, (value or "").encode().lower()) for value in values]
    actual = [
        words.phrase(start, stop).encode()
        for start, stop in zip(words.first, words.first[1:])
    ]
    assert actual == [b" ".join(doc_words) for doc_words in expected]

    all_words = sum(expected, [])
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_slices_respect_byte_limit_except_for_single_oversized_text():
    slices = iter_slices(texts("abc", None, "de", "f" * 9, "", "g"), most_bytes=5)
    assert [(text_slice.start, text_slice.stop) for text_slice in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_udf_receives_text_once_as_valid_utf8(spark, capsys):
    def compute_fields(values):
        return [np.array([len(value) for value in values.to_pylist()]), values]

    # The bytes are intentionally invalid UTF-8.
    input_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    result_df = with_text_fields(
        input_df, "text", compute_fields, "chars long, text string"
    )
    assert result_df.first().asDict() == {"text": "a�b", "chars": 3}
    result_df.explain()
    assert capsys.readouterr().out.count("from_text(") == 1
