import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shoptide.llm import queries, transducer
from shoptide.llm.corpus import TOKENIZER, table
from shoptide.llm.token_counts import (
    compose_prefixes,
    count_tokens,
    compute_token_counts,
)
from shoptide.llm.transducer import Transducer
from shoptide.llm.vocabulary import (
    MergeRules,
    read_merge_rules,
    read_pieces,
    resolve_tokenizer_path,
)
from tests.llm.made_up import EDGE_CASE_ROWS, preserves_conflicting_columns, documents
from tests.support import in_order, rows_of

MODEL_PATH = resolve_tokenizer_path(TOKENIZER)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
TRANSDUCER = Transducer(read_merge_rules(MODEL_PATH))


def reference_token_counts(texts):
    return [
        len(tokens)
        for tokens in REFERENCE_TOKENIZER.encode(
            [text or "" for text in texts], num_threads=1
        )
    ]


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("ab ▁\r-="), min_size=1, max_size=4),
    st.sampled_from([1, 2, 7, 50]),
)
def test_counts_match_sentencepiece_for_any_text_and_chunk_size(texts, chunk_size):
    assert count_tokens(
        TRANSDUCER, texts, chunk_size
    ).tolist() == reference_token_counts(texts)


def test_counts_concatenated_pieces_and_repeated_characters():
    rng = random.Random(0)
    pieces = read_pieces(MODEL_PATH)
    texts = ["".join(rng.choices(pieces, k=200)) for _ in range(60)]
    texts += [
        unit * repeats
        for unit in (" ", "-", "=", "*", "a", "ha", "\r", "…")
        for repeats in (15, 16, 17, 31, 1001)
    ]
    assert count_tokens(TRANSDUCER, texts, 13).tolist() == reference_token_counts(texts)


def test_long_range_merge_dependency_widens_state_maps():
    # Each pair has a higher merge priority than the previous one, so the last character determines every merge.
    letters = "".join(map(chr, range(0x100, 0x100 + 90)))
    scores = {letter: 0.0 for letter in letters} | {
        letters[i : i + 2]: float(i) for i in range(89)
    }
    counts = count_tokens(
        Transducer(MergeRules(scores, leading_space=False)),
        [letters[:n] for n in (88, 89, 90)],
        10,
    )
    assert counts.tolist() == [44, 45, 45]


def test_transition_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(transducer, "_MOST_TRANSITIONS", 0)
    for text in ("first of all", "and after that"):
        assert count_tokens(TRANSDUCER, [text], 5).tolist() == reference_token_counts(
            [text]
        )


def test_prefix_scan_matches_sequential_composition():
    exit_states, emitted_counts = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    for entry_state in range(4):
        state, total, expected = entry_state, 0, []
        for chunk in range(37):
            state, total = (
                exit_states[chunk, state],
                total + emitted_counts[chunk, state],
            )
            expected.append(total)
        assert (
            compose_prefixes(exit_states, emitted_counts)[1][:, entry_state].tolist()
            == expected
        )


def test_rejects_model_that_normalizes_input(tmp_path):
    model = ModelProto.FromString(REFERENCE_TOKENIZER.serialized_model_proto())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="removes white space"):
        read_merge_rules(tmp_path / "other.model")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    counts_df = compute_token_counts(documents(spark, rows), MODEL_PATH)
    expected = zip(
        [row[0] for row in rows],
        reference_token_counts([row[1] for row in rows]) if rows else [],
    )
    assert rows_of(counts_df.select("doc_id", "n_tokens")) == in_order(
        expected
    ) and preserves_conflicting_columns(counts_df, "n_tokens")


def test_counts_long_texts_split_at_arbitrary_boundaries(spark):
    rng = random.Random(1)
    pieces = read_pieces(MODEL_PATH)
    texts = ["".join(rng.choices(pieces, k=count)) for count in range(40)]
    texts += [
        unit * repeats
        for unit in (" ", "-", "a", "ha")
        for repeats in (20, 21, 41, 42, 333)
    ]
    counts_df = compute_token_counts(
        documents(spark, list(enumerate(texts)) * 2),
        MODEL_PATH,
        chunk=7,
        chunks_per_part=3,
    )
    assert rows_of(counts_df.select("doc_id", "n_tokens")) == in_order(
        list(enumerate(reference_token_counts(texts))) * 2
    )


def test_stored_corpus_matches_reference_counts(spark, data_dir):
    ids, texts = zip(
        *rows_of(
            table(spark, data_dir / "sf0.001", "documents").select("doc_id", "text")
        )
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 4096)
        for doc_id, text, n in zip(ids, texts, reference_token_counts(texts))
    ]
    assert rows_of(queries.document_lengths(spark, data_dir / "sf0.001")) == expected
