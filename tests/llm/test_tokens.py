import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from straphanger.llm import tokens
from straphanger.llm.workers import iter_block_slices
from tests.llm.corpus import LONG_TEXT


def assert_tokens_match_regex(texts):
    actual = tokens.tokenise(pa.array(texts, pa.string()), tokens.WORDS_AND_SYMBOLS)
    pattern = regex.compile(r"[\p{L}\p{M}\p{N}]+|[\p{P}\p{S}]+")
    matches = [list(pattern.finditer(text or "")) for text in texts]
    assert actual.counts.tolist() == list(map(len, matches))
    expected = [match for text_matches in matches for match in text_matches]
    assert list(zip(actual.starts, actual.starts + actual.lengths)) == [
        match.span() for match in expected
    ]
    pairs = set(zip(actual.hashes.tolist(), [match[0].lower() for match in expected]))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


@settings(deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text("aAéÉ𝔴字1 \n\x00.!$"), min_size=1))
def test_tokens_split_by_character_class_and_hash_case_insensitively(texts):
    assert_tokens_match_regex(texts)


def test_tokens_are_not_split_at_block_boundaries():
    assert_tokens_match_regex(["first", LONG_TEXT, None, LONG_TEXT.upper()])


@pytest.mark.parametrize("sizes", [[], [0], [3, 3, 50, 1, 0, 9, 9]])
def test_blocks_cover_all_values_and_are_bounded(sizes):
    values = pa.array(["x" * size for size in sizes], pa.string())
    sizes_by_block = [sizes[block] for block in iter_block_slices(values, 10)]
    assert sum(sizes_by_block, []) == sizes and all(
        sum(value_sizes[1:]) <= 10 for value_sizes in sizes_by_block
    )
