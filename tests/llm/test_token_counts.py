"""Tests comparing token counts with the reference tokenizer libraries."""

import json
from functools import cache, partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hazegrid.llm.token_counts import count_tokens, tokenizer_path
from hazegrid.llm.tokenizer import ByteLevelPipeline, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'S",
    "'ll",
    " ",
    "\n",
    "\xa0",
    "\x85",
    "İ",
    "Σ",
    "é",
]
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SENTENCEPIECE_EDGE_CASES = ["<s>", "</s>", "<unk>", "<0x0A>", "▁", " " * 19, "\0"]
TEXT_FRAGMENTS = (
    st.sampled_from(EDGE_CASE_STRINGS + SENTENCEPIECE_EDGE_CASES)
    | st.text(st.characters(max_codepoint=0x24F))
    | st.text(max_size=3)
)


@cache
def tokenizers_of(name):
    path = tokenizer_path(name)
    if name == SENTENCEPIECE_FILE:
        return SentencePieceProcessor(model_file=str(path)).encode, read_tokenizer(path)
    return partial(
        Tokenizer.from_file(str(path)).encode, add_special_tokens=False
    ), read_tokenizer(path)


def reference_token_count(name, text):
    return len(tokenizers_of(name)[0](text))


def custom_token_count(name, text):
    tokenizer = tokenizers_of(name)[1]
    return sum(map(tokenizer.count_pieces, tokenizer.split(text)))


@pytest.mark.parametrize("name", [*TOKENIZER_FILES, SENTENCEPIECE_FILE])
@settings(max_examples=500, deadline=None)
@given(pieces=st.lists(TEXT_FRAGMENTS))
def test_counts_per_pre_token_sum_to_reference_count(name, pieces):
    assert custom_token_count(name, "".join(pieces)) == reference_token_count(
        name, "".join(pieces)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_fast_path_matches_reference_for_each_supported_character(name):
    for character in map(chr, [*range(0x300), *range(0x2000, 0x2070)]):
        text = "Ab{0}cd {0}{0} 1{0}2 !{0}'s {0}".format(character)
        assert custom_token_count(name, text) == reference_token_count(name, text), hex(
            ord(character)
        )


@pytest.mark.parametrize(
    "routes", [{}, {"n_common": 20, "n_probed_documents": 10}, {"n_common": 0}]
)
def test_counts_are_exact_regardless_of_broadcast_settings(spark, routes):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_STRINGS),
        *(
            (n, random_text(n, 5 * n).title() + ".".join(EDGE_CASE_STRINGS))
            for n in range(30)
        ),
    ]
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            reference_token_count(TOKENIZER_FILES[0], text or ""),
        )
        for doc_id, text in rows
    ]
    counts = count_tokens(
        documents(spark, rows), tokenizer_path(TOKENIZER_FILES[0]), **routes
    )
    assert sort_rows(counts) == sort_rows(expected)


def test_sentencepiece_counts_are_exact(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(SENTENCEPIECE_EDGE_CASES),
        (99, f" {random_text(1, 40)}  {'.'.join(EDGE_CASE_STRINGS)} "),
    ]
    expected = [
        (doc_id, reference_token_count(SENTENCEPIECE_FILE, text or ""))
        for doc_id, text in rows
    ]
    counts = count_tokens(
        documents(spark, rows), tokenizer_path(SENTENCEPIECE_FILE), n_common=20
    )
    assert sort_rows(counts.drop("n_bytes")) == sort_rows(expected)


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_path(TOKENIZER_FILES[0])).count()
        == 0
    )


def test_unsupported_tokenizer_is_rejected():
    definition = json.loads(tokenizer_path(TOKENIZER_FILES[0]).read_text()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="unsupported"):
        ByteLevelPipeline(json.dumps(definition))
    with pytest.raises(ValueError, match="unsupported"):
        read_tokenizer("ranks.tiktoken")
