"""Test detected secret spans against Python's ``re`` module. All credentials are fake test data."""

import random
import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, sha256, write_corpus
from tests.support import get_physical_plan
from tillsight.llm.jobs import document_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def random_secret(seed, length=24):
    return "".join(
        random.Random(seed).choices("ghjkmnpqrstuvwGHJKMNPQRSTUVW", k=length)
    )


def find_base_spans(text):
    matches = [
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_python_regex(spark, tmp_path):
    fragments = [
        "token",
        "Api_Key",
        "SECRET",
        "paſswd",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "😀é",
        "\n",
        "AKIA",
        "0a1b2c3d",
    ]
    fragments += ["QRS4567", "AKIAQRS4567"]
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: " + random_secret(0),
        "0f" * 8 + " ",
        ("é" + "0f" * 8) * 5000,
        "a" * 200_000,
    ]
    texts += ["".join(rng.choices(fragments, k=120)) for _ in range(150)]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    result = document_secrets(
        spark, write_corpus(tmp_path, {"documents": rows + rows[-3:]})
    )
    assert not any(name in get_physical_plan(result) for name in ("Python", "Arrow"))
    actual = result.collect()
    assert len(actual) == len(texts) + 3 and all(
        sum(row[f"n_{kind}"] for row in actual) > 30 for kind in BASE_PATTERNS
    )
    for row in actual:
        spans = find_base_spans(texts[row.doc_id])
        assert (row.spans, row.base_sha256) == (
            ",".join(spans),
            sha256(",".join(spans)),
        )
        assert [row[f"n_{kind}"] for kind in BASE_PATTERNS] == [
            sum(span.startswith(kind) for span in spans) for kind in BASE_PATTERNS
        ]
