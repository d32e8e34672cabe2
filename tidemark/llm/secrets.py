"""Finds secrets in texts and tells examples that everybody copies from credentials that one owner leaked.

Each candidate is hashed; over the whole corpus, the distinct repositories
and owners that hold the same hash are counted. A value seen with several
owners is a documented example or default, one that stays with a single owner
looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import free_names, new_run_dir, store
from tidemark.llm.spans import located, matches

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)""")
# Runs too short to be a secret are skipped right away; a longer match could not begin inside them.
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}+", "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+"}
SHORTEST = {"assign": 8, "access": 16, "hex": 32}
# A value that occurs with this many owners is an example that people copy.
COPIED_OWNERS = 3


def _secret(kind: str, value: Column) -> Column:
    return F.regexp_extract(value, ASSIGN, 2) if kind == "assign" else value


def find_secrets(docs: DataFrame, repository: str, owner: str, copied_owners: int = COPIED_OWNERS,
                 run_dir: str | None = None) -> DataFrame:
    """``docs`` without its text and with ``secrets``: kind, start, end, hash, repositories, owners and verdict of each candidate, by place.

    ``repository`` and ``owner`` name columns of ``docs``. The verdict is
    ``copied`` from ``copied_owners`` distinct owners on, ``spread`` for
    several repositories of fewer owners, else ``live``. A NULL repository or
    owner counts as one of its own. Positions count code points, end
    exclusive. A NULL or empty text has an empty list. Secrets themselves are
    never returned, only their SHA-256. All columns are kept, but for a former
    ``secrets``.
    """
    run_dir = run_dir or new_run_dir(docs.sparkSession, "secrets")
    names = [c for c in docs.columns if c.lower() not in ("secrets", "text")]
    own = dict(zip(PATTERNS, free_names(docs, *(f"_{k}" for k in PATTERNS)), strict=True))
    row, = free_names(docs, "_row")
    text = F.coalesce("text", F.lit(""))
    staged = docs.select(*names, "text", *[matches(text, PATTERNS[k]).alias(c) for k, c in own.items()])

    def spans(number: int, kind: str, found: Column) -> Column:
        kept = F.filter(located(text, found, PATTERNS[kind], kind),
                        lambda s: F.char_length(_secret(kind, s["value"])) >= SHORTEST[kind])
        return F.transform(kept, lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("n"), s["kind"].alias("kind"), s["end"].alias("end"),
            F.sha2(_secret(kind, s["value"]), 256).alias("hash")))

    located_ = [spans(n, k, F.col(c)) for n, (k, c) in enumerate(own.items())]
    # Stored without the texts: the corpus-wide counts and the final rows both come from it.
    found = store(staged.select(*names, F.sort_array(F.concat(*located_)).alias("secrets")).withColumn(
        row, F.monotonically_increasing_id()), run_dir, "found")
    each = found.where(F.size("secrets") > 0).select(
        row, F.struct(F.col(repository).alias("r")).alias("repository"), F.struct(F.col(owner).alias("o")).alias("owner"),
        F.explode("secrets").alias("s"))
    holders = each.select(F.col("s.hash").alias("hash"), "repository", "owner").distinct()
    repositories = holders.select("hash", "repository").distinct().groupBy("hash").agg(F.count("*").alias("repositories"))
    owners = holders.select("hash", "owner").distinct().groupBy("hash").agg(F.count("*").alias("owners"))
    verdict = F.when(F.col("owners") >= copied_owners, "copied").when(F.col("repositories") > 1, "spread").otherwise("live")
    judged = each.withColumn("hash", F.col("s.hash")).join(repositories.join(owners, "hash"), "hash").groupBy(row).agg(
        F.sort_array(F.collect_list(F.struct(
            "s.start", "s.n", "s.kind", "s.end", "hash", "repositories", "owners", verdict.alias("verdict")))).alias("judged"))
    empty = F.array().cast("array<struct<start:bigint,n:int,kind:string,end:bigint,hash:string,repositories:bigint,"
                           "owners:bigint,verdict:string>>")
    final = F.transform(F.coalesce("judged", empty), lambda s: F.struct(
        *[s[c].alias(c) for c in ("kind", "start", "end", "hash", "repositories", "owners", "verdict")]))
    return found.drop("secrets").join(judged, row, "left").select(*names, final.alias("secrets"))
