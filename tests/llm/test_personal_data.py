"""Known forms against plain patterns, long texts, and the columns of the whole job.  All
addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import personal_data
from ledgerlake.llm.personal_data import context, digit_runs, known_spans, passes_luhn, unknown_spans

OLD_UNKNOWN = re.compile(r"[A-Za-z0-9@._+-]*[0-9](?:[A-Za-z@._+-]*[0-9]){3}[A-Za-z0-9@_+-]*")


def plain_spans(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(out)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab@.%-+ 0123\n(é", max_size=60))
def test_forms_equal_plain_patterns(text):
    assert known_spans(text) == plain_spans(text)
    assert digit_runs(text) == [m.span() for m in OLD_UNKNOWN.finditer(text)]


@pytest.mark.parametrize("text", ["a" * 300_000 + "@", "1" * 300_000 + ".1", "0" * 9_000 + "1.2.3.4", "a.b-c" * 60_000,
                                  "1.2.3." * 50_000, "id 12345 " * 30_000, "+1" + "-" * 300_000, "x" * 200_000 + " y 12345"],
                         ids=range(8))
def test_long_runs_take_time_in_proportion(text):
    began = time.process_time()
    known_spans(text)
    unknown_spans(text, {"12345 id": {0, 1, 2, 3}})
    assert time.process_time() - began < 5


def test_contexts_have_whole_words():
    assert context("x " + "a" * 900 + " " + "b" * 900 + " 12345", 1804) == "a" * 900 + " " + "b" * 900
    assert context("other line\nword 12", 16) == "word"


def test_columns_of_every_document(spark, tmp_path):
    texts = [None, "", "write to ann@example.org or 10.0.0.1", "card 4111 1111 1111 1111, call +1 (555) 010-0199",
             "é 🙂 bob@example.org", "0" * 9_000 + "1.2.3.4", "256.1.1.1 and 1.2.3.4.5"]
    rows = [(i, text, "extra") for i, text in enumerate([*texts, texts[2]])]
    spark.createDataFrame(rows, "doc_id long, text string, base string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {tuple(r)[0]: tuple(r)[1:] for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        spans = plain_spans(text or "") if len(text or "") < 4_000 else [(0, 1, 9_007)]
        joined = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert found[i] == (*(sum(k == kind for _, k, _ in spans) for kind in range(4)),
                            hashlib.sha256(joined.encode()).hexdigest(), joined)
