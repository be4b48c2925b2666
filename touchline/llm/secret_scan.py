"""Secrets in texts: a trigram index chooses which rules can match which documents.

From each rule's regular expression follows which three-letter sequences a
match must hold.  An inverted index of those trigrams is intersected per rule;
only the remaining documents are scanned with the rule.  Rules without such
trigrams scan every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.work import match_places, stored
from touchline.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    kind: str
    pattern: str
    least: int = 0  # characters that the group must have; shorter matches are dropped
    group: int = 0


# In a run of one class of characters, matches of at least n characters are the
# matches of any length without those below n, so {n,} replaces a filter there.
RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               8, 2),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("bearer", r"(?i:authorization):\x20*(?i:bearer)\x20+([A-Za-z0-9._~+/=-]+)", 16, 1),
)
BASE = ("assign", "access", "hex")
MOST_ALTERNATIVES = 64


def _literals(tree) -> list[tuple[str, ...]]:
    """Alternatives of a parsed expression, each as the strings that a match must hold, in order.

    A gap between two strings stands for text that may vary.
    """
    ways: list[tuple[str, ...]] = [("",)]

    def then(following: list[tuple[str, ...]]) -> None:
        joined = {a[:-1] + (a[-1] + b[0],) + b[1:] for a in ways for b in following}
        ways[:] = sorted(joined) if len(joined) <= MOST_ALTERNATIVES else sorted({a + ("",) for a in ways})

    for code, value in tree:
        name = str(code)
        if name == "LITERAL":
            then([(chr(value),)])
        elif name == "SUBPATTERN":
            then(_literals(value[-1]))
        elif name == "BRANCH":
            then([way for branch in value[1] for way in _literals(branch)])
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[:2] == (0, 1):
            then([("",), *_literals(value[2])])
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0]:
            then([way + ("",) for way in _literals(value[2])])
        elif name not in ("AT", "ASSERT", "ASSERT_NOT"):
            then([("", "")])
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which a match holds at least one whole set; empty if some match holds none."""
    sets = {frozenset(s[i:i + 3].lower() for s in way for i in range(len(s) - 2))
            for way in _literals(regex_parser.parse(pattern))}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def rule_candidates(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Documents that hold the trigrams of a rule: doc_id, text_key and the array ``kinds``.

    The index lists only trigrams that some rule asks for.
    """
    queries = [(rule.kind, i, t, len(s)) for rule in rules for i, s in enumerate(trigram_query(rule.pattern)) for t in s]
    wanted = docs.sparkSession.createDataFrame(queries, "kind string, way int, trigram string, needed int")
    trigrams = sorted({t for _, _, t, _ in queries})
    low = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.lower("text").alias("low"))
    postings = (low.select("doc_id", "text_key", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("low", F.lit(t)), t) for t in trigrams]))).alias("trigram")).distinct())
    return (postings.join(F.broadcast(wanted), "trigram")  # a few rows for each rule
            .groupBy("doc_id", "text_key", "kind", "way").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
            .where("n = needed").groupBy("doc_id", "text_key").agg(F.collect_set("kind").alias("kinds")))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Spans of all rules in every text: doc_id and ``spans``, an array of (start, kind_no, end, kind).

    Places count code points; spans are sorted by start, then by the order of
    the rules.  Matches of one rule do not overlap.  A null text counts as
    empty; every input row gives one output row, repeated rows included.
    """
    chosen = stored(rule_candidates(docs, rules), "secret-candidates")
    text = F.coalesce(F.col("d.text"), F.lit(""))
    rows = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).alias("d")
            .join(chosen.hint("merge").alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                  & (F.col("d.text_key") == F.col("c.text_key")), "left")
            .select("d.doc_id", text.alias("text"), F.coalesce("c.kinds", F.array().cast("array<string>")).alias("kinds")))

    def spans(number: int, rule: SecretRule) -> Column:
        found = match_places(F.col("text"), rule.pattern, rule.group)
        if rule.least:
            found = F.filter(found, lambda m: m["part"] >= rule.least)
        found = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind_no"),
                                                      m["end"].alias("end"), F.lit(rule.kind).alias("kind")))
        gate = (F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern)
                else F.col("text").rlike(rule.pattern))
        return F.when(gate, found).otherwise(F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string>>"))

    return rows.select("doc_id", F.array_sort(F.concat(*[spans(i, r) for i, r in enumerate(rules)])).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the three base kinds, a digest of their spans and the list of all spans, per document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind_no"] < len(BASE))
    return find_secrets(docs).select("doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"),
                                     listed(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of the whole ``documents`` table."""
    return secret_report(read_table(spark, data_dir, "documents"))
