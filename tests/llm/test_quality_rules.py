import random
import re

from tillfold.llm.quality_rules import host_rates, judge_documents
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(4)
    pool = ["a", "b", "né", "#x", "c|d", "\n", "\t", "\x0b", "\xa0", "\x1f", "😀", "A", "  "]
    texts = [" ".join(rng.choices(pool, k=rng.randrange(90))) for _ in range(250)]
    texts += [None, "", " \n ", "w" * 100_000, "same\n" * 30_000, "one", "one two"]
    rows = [(i, t, rng.choice(["h1", "h2", None]), 7) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    got = {r.doc_id: r for r in judge_documents(frame).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        r, expected = got[i], measures(text) if len(text or "") < 10_000 else None
        if expected:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, repr(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
        assert r.text == text


def test_strict_limits_hold_only_on_suspect_hosts(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    edgy = " ".join(f"word{i}#" if i % 6 == 0 else f"word{i}" for i in range(100))
    rows = [(i, clean, f"good{i % 9}") for i in range(180)] + [(900, edgy, "good0"), (901, edgy, "bad"), (902, clean, "bad")]
    rows += [(1000 + i, "too short", "bad") for i in range(40)]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[900].kept and got[902].kept and not got[901].kept


def test_small_hosts_are_shrunk_to_the_common_rate(spark):
    rows = [(f"h{h}", k < 10 + 3 * (30 - h), False) for h in range(30) for k in range(200)] + [("tiny", True, False)]
    ruled = spark.createDataFrame(rows, "source string, base_failed boolean, rule_failed boolean")
    rates = {r.quality_host: r.host_rate for r in host_rates(ruled, F.col("source")).collect()}
    assert rates["h29"] < rates["tiny"] < rates["h0"]


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_small_hosts_that_differ_by_chance_are_not_suspect(spark):
    rng = random.Random(8)
    rows = [(f"h{h}", rng.random() < 0.2, False) for h in range(3000) for _ in range(rng.choice([1, 1, 2, 3]))]
    ruled = spark.createDataFrame(rows, "source string, base_failed boolean, rule_failed boolean")
    assert host_rates(ruled, F.col("source")).where("host_suspect").count() < 30
    worse = [("bad", True, False)] * 60 + [(f"g{h}", rng.random() < 0.1, False) for h in range(300) for _ in range(40)]
    ruled = spark.createDataFrame(worse, "source string, base_failed boolean, rule_failed boolean")
    assert [r.quality_host for r in host_rates(ruled, F.col("source")).where("host_rate > 0.5").collect()] == ["bad"]


def test_the_verdict_equals_a_plain_recomputation(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        host = rng.choice(["a", "b", "c", None])
        words = [f"word{k}" for k in range(20 if host == "b" and i % 3 else 100)]
        marked = rng.choice([0, 15, 40])
        rows.append((i, " ".join(w + "#" * (k < marked) for k, w in enumerate(words)), host))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r.doc_id: r for r in judge_documents(docs).collect()}
    failed = {i: j.base_failed or j.n_symbols > 0.25 * j.n_words for i, j in judged.items()}
    hosts = {h: [failed[i] for i, _, host in rows if host == h] for h in ("a", "b", "c", None)}
    ruled = docs.sparkSession.createDataFrame([(h, f, False) for h, fs in hosts.items() for f in fs], "source string, base_failed boolean, rule_failed boolean")
    suspect = {r.quality_host for r in host_rates(ruled, F.col("source")).where("host_suspect").collect()}
    assert suspect == {"b"}
    for i, _, host in rows:
        strict = judged[i].n_symbols > 0.1 * judged[i].n_words
        assert judged[i].kept == (not failed[i] and not (host in suspect and strict))


def test_every_document_is_told_how_its_host_does(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    rows = [(i, clean if i % 4 else "too short", ["a", "b", None][i % 3]) for i in range(90)]
    rows += [(100 + i, "too short", "bad") for i in range(40)] + [(200, clean, "bad")]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows)
    assert {r.host_suspect for r in got if r.source == "bad"} == {True}
    assert {r.host_suspect for r in got if r.source != "bad"} == {False}
    assert all(0 < r.host_rate < 1 for r in got)
    assert {r.doc_id for r in got if r.kept} == {i for i, text, _ in rows if text == clean}
