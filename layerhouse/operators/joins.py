"""Left lookups that keep every base row and stay balanced under skew.

All joins in the warehouse are left outer equi-joins on one column:
unmatched base rows survive with NULLs, NULL keys never match and repeated
lookup keys multiply rows. Two things keep them cheap at scale:

* Whether the lookup side is broadcast is left to Spark, which knows or
  measures its size in bytes. With adaptive execution and its skew-join
  handling, the base is read once and oversized partitions (hot keys, NULL
  keys) are split at run time.
* Without it, base rows with a NULL key (which cannot match) draw a random
  salt, so they spread over the shuffle instead of all hashing into one
  partition, and hot keys are salted: keys holding more than ``hot_key_rows``
  base rows are found with a map-side combined count (a table of at most
  ``rows / hot_key_rows`` keys, so its broadcast is bounded), their base rows
  are spread over several salt values and their lookup rows are replicated
  once per salt. Any salt value finds every lookup row of its key, so the
  result does not depend on which salt a row drew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT = "__hot_key"
SALTS = "__salts"
SALT = "__salt"
RKEY = "__lookup_key"


def _adaptive_skew_join(spark) -> bool:
    """Whether the session splits skewed shuffle-join partitions at run time."""
    conf = spark.conf
    # Without a default of its own, get() returns the session's value or Spark's default.
    return (conf.get("spark.sql.adaptive.enabled").lower() == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled").lower() == "true")


def left_lookup(
    base: DataFrame,
    lookup: DataFrame,
    base_key: str | list[str],
    lookup_key: str | list[str],
    cols: list[str],
    *,
    condition: Column | None = None,
    hot_key_rows: int = 1_000_000,
    null_spread: int = 1024,
    adaptive_skew: bool | None = None,
    seed: int = 11,
) -> DataFrame:
    """Left-join ``base`` to ``lookup`` on ``base_key = lookup_key`` and add ``cols``.

    Keys may be one column or a list of columns (all must be equal, NULL never
    matches). ``condition`` is an extra join predicate over base columns and
    ``cols``. ``adaptive_skew`` chooses how a shuffle join handles skew: by
    adaptive execution (one read of the base) or by explicit salting; by
    default adaptive execution when the session enables it and its skew-join
    handling. Output columns: every base column, then ``cols``.
    """
    bkeys = [base_key] if isinstance(base_key, str) else list(base_key)
    lkeys = [lookup_key] if isinstance(lookup_key, str) else list(lookup_key)
    rnames = [f"{RKEY}{i}" for i in range(len(lkeys))]
    right_nn = None
    for k in lkeys:
        c = F.col(k).isNotNull()
        right_nn = c if right_nn is None else right_nn & c
    right = lookup.where(right_nn).select(
        *[F.col(k).alias(r) for k, r in zip(lkeys, rnames)], *[F.col(c) for c in cols]
    )
    out_cols = base.columns + cols

    def on(extra: Column | None = None) -> Column:
        cond = None
        for b, r in zip(bkeys, rnames):
            e = F.col(b) == F.col(r)
            cond = e if cond is None else cond & e
        if extra is not None:
            cond = cond & extra
        if condition is not None:
            cond = cond & condition
        return cond

    if adaptive_skew is None:
        adaptive_skew = _adaptive_skew_join(base.sparkSession)
    if adaptive_skew:
        # One read of the base; adaptive execution splits oversized partitions of the
        # base side (hot keys, NULL keys) into several tasks at run time.
        return base.join(right, on(), "left").select(*out_cols)

    base_nn = None
    for k in bkeys:
        c = F.col(k).isNotNull()
        base_nn = c if base_nn is None else base_nn & c
    hot_key = F.struct(*[F.col(k) for k in bkeys]) if len(bkeys) > 1 else F.col(bkeys[0])
    right_key = F.struct(*[F.col(r).alias(k) for r, k in zip(rnames, bkeys)]) if len(bkeys) > 1 else F.col(rnames[0])
    hot = (
        base.where(base_nn)
        .groupBy(hot_key.alias(HOT))
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > hot_key_rows)
        .select(HOT, F.ceil(F.col("__n") / F.lit(hot_key_rows)).cast("int").alias(SALTS))
    )
    # Rows with a NULL key can never match; a random salt spreads them over the shuffle
    # instead of hashing them all into one partition. Hot keys draw one of their salts.
    salted_base = (
        base.join(F.broadcast(hot), hot_key == F.col(HOT), "left")
        .withColumn(
            SALT,
            F.when(~base_nn, F.floor(F.rand(seed) * F.lit(null_spread)).cast("int"))
            .when(F.col(SALTS).isNull(), F.lit(0))
            .otherwise(F.floor(F.rand(seed) * F.col(SALTS)).cast("int")),
        )
        .drop(HOT, SALTS)
    )
    salted_lookup = (
        right.join(F.broadcast(hot), right_key == F.col(HOT), "left")
        .withColumn(
            "__lookup_salt",
            F.explode(
                F.when(F.col(SALTS).isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col(SALTS) - 1)
                )
            ),
        )
        .drop(HOT, SALTS)
    )
    joined = salted_base.join(salted_lookup, on(F.col(SALT) == F.col("__lookup_salt")), "left")
    return joined.select(*out_cols)


def flag_matches(
    base: DataFrame, lookup: DataFrame, base_key: str | list[str], lookup_key: str | list[str],
    flag: str, **kwargs,
) -> DataFrame:
    """Add a BOOLEAN ``flag``: does any ``lookup`` row carry the base row's key (NULL never matches)."""
    lkeys = [lookup_key] if isinstance(lookup_key, str) else list(lookup_key)
    keys = lookup.select(*lkeys).dropDuplicates().withColumn(flag, F.lit(True))
    out = left_lookup(base, keys, base_key, lkeys, [flag], **kwargs)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def enrich(
    df: DataFrame, lookup: DataFrame, on: tuple[str, str], cols: list[str], **kwargs
) -> DataFrame:
    """Add attributes ``cols`` from another source and keep every base row."""
    return left_lookup(df, lookup, on[0], on[1], cols, **kwargs)


def lookup_key(
    fact: DataFrame, dim: DataFrame, on: tuple[str, str], key: str, **kwargs
) -> DataFrame:
    """Swap a business key for the dimension's surrogate key; orphans get NULL."""
    return left_lookup(fact, dim, on[0], on[1], [key], **kwargs)
