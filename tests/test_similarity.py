"""Test near-duplicate search against a brute-force dynamic programming reference."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from basketcast.kernels.texts import encode, compute_lcs_similarity

# Synthetic session row serialized as text, excluding its id.
SESSION_TEXT = (
    "S-7C1E90B4D2A65F38E04B19C7A3D58F62134152.751521afternoon0DesktopCreditSocial_media"
    "3.18422.90716441FalseCredit:Social_media0.46"
)


def score(a: str, b: str) -> int:
    row = np.zeros(len(b) + 1, dtype=int)
    for char_a in a:
        diagonal = row[:-1] + np.array([char_a == char_b for char_b in b], dtype=int)
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], diagonal))
    return round(200 * int(row[-1]) / (len(a) + len(b))) if a or b else 100


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "x", "é"]) + text[pos + rng.randrange(2) :]
    return text


def make_near_duplicates(
    n_copies: int, n_edits: int, chars_removed_per_edit: int
) -> list[tuple[int, str]]:
    """Generate synthetic copies of SESSION_TEXT with unique ids and edits at random positions."""
    rng, copies = random.Random(n_edits), []
    for row_id in range(5_000_000_000, 5_000_000_000 + n_copies):
        text = SESSION_TEXT
        for pos in rng.sample(range(len(text)), n_edits):
            text = (
                text[:pos]
                + rng.choice("ghjkquvwxyzGHJKQUVWXYZ")
                + text[pos + chars_removed_per_edit :]
            )
        copies.append((row_id, f"{row_id}{text}"))
    return copies


@pytest.fixture(scope="module")
def texts():
    """Return synthetic random strings and near-duplicates created by editing them."""
    rng = random.Random(5)
    samples = [
        "",
        "",
        "abcdefghij",
        "bcdefghijX",
        "\N{HEADPHONE}" * 9 + "a",
        "\N{HEADPHONE}" * 10,
    ]
    samples += ["z" * 200, "z" * 163, "z" * 162, "z" * 161]
    for length in (3, 12, 20, 21, 40, 48, 64, 65, 80):
        original = "".join(rng.choices("abcdef0123", k=length))
        samples += [
            apply_random_edits(original, i * length // 40, rng) for i in range(7)
        ]
    return list(enumerate(samples))


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.tuples(*[st.text("ab\0é\N{HEADPHONE}", max_size=70)] * 2),
        min_size=1,
        max_size=6,
    )
)
def test_batched_lcs_similarity_matches_reference(pairs):
    left, right = (encode(list(side)) for side in zip(*pairs))
    indices = np.arange(len(pairs))
    assert compute_lcs_similarity(left, indices, right, indices).tolist() == [
        score(a, b) for a, b in pairs
    ]
