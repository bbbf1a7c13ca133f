"""Hypothesis strategy for edge-case texts likely to expose tokenizer differences."""

from hypothesis import strategies as st

_TEXT_FRAGMENTS = [
    *" \n\t\r  \u0085\x1c\x00\x02\x7f.'é漢🌾▁",
    " ",
    " ",
    "  ",
    " " * 17,
    "the",
    "a",
    "'s",
    "12",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "....",
    "ﬁ",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    min_size=1,
    max_size=6,
)
