"""Secret spans against Python's regular expressions, and the decision by owners.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re

from logloom.llm import queries, secret_scan

KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
LIVE, COPIED = "zq81hd7Kx02mPq55Tt", "examplePassword123"


def plain_spans(text):
    found = [(m.start(), rank, m.end()) for rank, (_, pattern, group, least) in enumerate(KINDS)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [f"{KINDS[rank][0]}:{start}:{end}" for start, rank, end in sorted(found)]


def check(rows, texts):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        plain = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("bare")] == plain
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(kind) for s in plain) for kind, *_ in KINDS]


def test_whole_table(spark, odd):
    check(queries.document_secrets(spark, odd).collect(), {r.doc_id: r.text for r in queries.read_documents(spark, odd).collect()})


def test_edge_cases_and_bare_occurrences(spark, tmp_path):
    texts = {
        1: None, 2: "", 3: f"é𝄞 PassWord: '{LIVE}' end", 4: f"seen {LIVE} again", 5: "token=abc secret=token : abcdefgh", 6: "a" * 50 + " AKIA" + "B" * 15,
        7: "AKIA" + "Z9" * 8 + " api_key==x12345 apikey = 0123456789abcdef01234567", 8: "token=abcdef" * 300, 9: "Kelvin K: toKen=abcdef1",
        **{10 + i: f"password={COPIED} and {COPIED}" for i in range(4)}, 20: f"just {COPIED}",
    }
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in texts.items()], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_secrets(spark, str(tmp_path)).collect()
    check(rows, texts)
    spans = {r.doc_id: r.spans for r in rows}
    assert spans[4] == f"bare:5:{5 + len(LIVE)}" and spans[20] == "" and "bare" not in spans[10]


def test_masking_leaves_copied_examples_and_other_columns(spark):
    rows = [(1, f"é password={LIVE}, then {LIVE}.", "a", 1), (2, "nothing", None, 2), (3, None, "a", 3), (4, 'token = "0123456789abcdef01234567" x', "b", 4),
            *((10 + i, f"password={COPIED}", f"s{i}", 5) for i in range(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, secret_spans int")
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    want = {r[0]: r[1] for r in rows} | {1: "é [secret], then [secret].", 4: '[secret]" x'}
    assert {r.doc_id: r.text for r in masked.collect()} == want
    assert secret_scan.mask_secrets(docs.limit(0)).count() == 0


def test_example_copied_all_over_one_owner(spark):
    """A value in very many documents of one source is an example; one in a few of them is live."""
    rows = [*((i, f"password={COPIED}", "hot") for i in range(60)), (100, f"just {COPIED}", "hot"), *((200 + i, f"password={LIVE}", "hot") for i in range(3)), (300, f"just {LIVE}", "hot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked == {i: text.replace(f"password={LIVE}", "[secret]").replace(LIVE, "[secret]") for i, text, _ in rows}


def test_texts_with_very_many_matches(spark, tmp_path):
    """Numbers of matches around the length of a block, and several kinds mixed in one long text."""
    texts = {n: " é ".join(f"token={i:06d}" for i in range(n)) for n in (127, 128, 129, 256, 257)}
    texts[1] = " ".join(f"{i:030x} secret: v{i:07d} AKIA{i:020d}" for i in range(3000))
    rows = [(i, text, "made-up") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    check(queries.document_secrets(spark, str(tmp_path)).collect(), texts)
