"""Quality rules for documents, judged together with the host that they come from.

Each document is measured and held against fixed rules. Failures are summed by
host, and every host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to the hosts themselves, so a host with few documents is not condemned
for one of them. Documents of hosts that stay above the usual rate must meet stricter
limits. Documents that meet every limit are kept whatever their host.

Everything is a built-in column expression, so the rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.session import new_work_path, write_and_reload

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICTS = ("base_failed", "rule_failed", "host_rate", "host_suspect", "kept")

# Limits as shares: (anywhere, on suspect hosts).
SYMBOLS_PER_WORD = (0.25, 0.1)
DUPLICATE_LINES = (0.5, 0.3)
CAPITALS = (0.6, 0.4)

# A host is suspect when its shrunk failure rate exceeds the mean rate of hosts by this factor.
SUSPECT_FACTOR = 1.5

_HELD = ("quality_words", "quality_lines", "quality_runs", "quality_sorted", "quality_capitals", "quality_host")


def _measured(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with the measures; the steps are separate projections so each array is built once."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words, lines, runs, ordered = (F.col(c) for c in _HELD[:4])
    n = F.size(words)
    has_word = r"[^\x20\x09-\x0D]"
    starts = F.filter(  # of three-word runs that stand twice or more: equal to a neighbour in sorted order
        ordered,
        lambda run, i: ((i > 0) & (ordered[F.greatest(i - 1, F.lit(0))]["run"] == run["run"]))
        | ((i < F.size(ordered) - 1) & (ordered[F.least(i + 1, F.size(ordered) - 1)]["run"] == run["run"])),
    )
    return (
        docs.drop(*MEASURES, *VERDICTS, *_HELD)
        .withColumns({
            "quality_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""),
            "quality_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word)),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "quality_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")),
        })
        .withColumns({
            "n_words": n.cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "quality_runs": F.when(n >= 3, F.transform(
                F.slice(words, F.lit(1), F.greatest(n - 2, F.lit(0))),
                lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2]),
            )).otherwise(F.array().cast("array<string>")),
        })
        .withColumn("quality_sorted", F.when(
            F.size(F.array_distinct(runs)) < F.size(runs),
            F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))),
        ).otherwise(F.array().cast("array<struct<run:string,at:int>>")))
        .withColumn("n_repeat_words", F.size(F.array_distinct(F.flatten(
            F.transform(starts, lambda run: F.sequence(run["at"], run["at"] + 2))
        ))).cast("long"))
    )


def _over(symbols: float, repeated: float, capitals: float) -> Column:
    """Whether a document breaks one of the limits."""
    return (
        (F.col("n_symbols") > symbols * F.col("n_words"))
        | (F.col("n_dup_lines") > repeated * F.size("quality_lines"))
        | (F.col("quality_capitals") > capitals * F.col("word_chars"))
    )


def _ruled(docs: DataFrame, text_col: str) -> DataFrame:
    return _measured(docs, docs[text_col]).withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "rule_failed": _over(SYMBOLS_PER_WORD[0], DUPLICATE_LINES[0], CAPITALS[0]),
    })


def host_rates(ruled: DataFrame, host: Column) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by an empirical beta prior.

    The prior has the mean of the hosts' own rates, and their variance less what chance alone
    adds to it where hosts have few documents. If the hosts do not differ by more than chance,
    or there is only one, every host gets the common rate.
    """
    per_host = ruled.groupBy(host.alias("quality_host")).agg(
        F.count("*").alias("n_docs"),
        F.sum((F.col("base_failed") | F.col("rule_failed")).cast("long")).alias("n_failed"),
    )
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread, chance = per_host.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))).first()
    mean = mean or 0.0
    most = mean * (1 - mean)  # the variance if every host failed always or never
    alike = (spread / most - chance) / (1 - chance) if spread and most and chance < 1 else 0.0
    strength = max(1 / alike - 1, 0.0) if alike > 0 else None
    shrunk = F.lit(mean) if strength is None else (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return per_host.select(
        "quality_host", shrunk.alias("host_rate"), (shrunk > SUSPECT_FACTOR * mean).alias("host_suspect")
    )


def judge_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", keep_text: bool = True) -> DataFrame:
    """``docs`` with the measures of each text and whether to keep it.

    ``base_failed`` marks texts under 50 words and those with more than half of their words
    in repeated three-word runs; they are never kept. ``rule_failed`` marks too many symbols,
    repeated lines or capitals. Null and empty texts have no words and fail. A null host is
    a host of its own. Repeated rows are judged alike, each counts for its host. Columns of
    ``docs`` named like a result are replaced and names that begin with ``quality_`` are
    reserved; all others pass unchanged, the text only with ``keep_text``.

    ``host_rate`` and ``host_suspect`` tell of every document how its host does.

    The measured rows are written to the session's shared folder, since hosts must be summed
    before any document is judged. So are the rates, so that their size is known and the texts
    stay where they are unless there are very many hosts.
    """
    strict = _over(SYMBOLS_PER_WORD[1], DUPLICATE_LINES[1], CAPITALS[1])
    ruled = _ruled(docs, text_col).withColumn("quality_strict", strict).drop(*_HELD, *([] if keep_text else [text_col]))
    ruled = write_and_reload(ruled, new_work_path(docs.sparkSession, "measured"))
    hosts = write_and_reload(host_rates(ruled, F.col(host_col)), new_work_path(docs.sparkSession, "host-rates"))
    failed = F.col("base_failed") | F.col("rule_failed")
    judged = ruled.join(hosts, ruled[host_col].eqNullSafe(hosts["quality_host"]))
    return judged.withColumn("kept", ~failed & ~(F.col("quality_strict") & F.col("host_suspect"))).drop(
        "quality_host", "quality_strict"
    )
