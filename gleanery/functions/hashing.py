"""Deterministic hashing of row keys, for randomness that is stable across reruns and retries."""

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, md5, pmod, xxhash64

from gleanery.runtime.frames import quoted

DEFAULT_SEED = 42


def hash_bucket_by_bounds(
    keys: Sequence[str], bounds: Iterable[float], seed: int = DEFAULT_SEED
) -> Column:
    """Hash the keys to a value in [0, 1) and return the number of ``bounds`` at or below it.

    The value is the first 8 hex digits of the MD5 of ``seed:key:...``, divided by 2^32. Every SQL
    engine has MD5, so splits can be reproduced outside Spark. The bounds are converted to hex
    because parsing the digest as a number would take as long as the hashing itself.
    """
    digest = md5(
        concat_ws(":", lit(str(seed)), *(col(key).cast("string") for key in keys))
    )
    bound_checks = (
        digest >= f"{math.ceil(bound * 2**32):08x}" for bound in bounds if bound < 1
    )
    return sum((check.cast("int") for check in bound_checks), lit(0))


def hash_bucket(
    n_buckets: Column | int, *keys: Column | str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash the keys uniformly to a bucket from 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(lit(seed), *keys), lit(n_buckets))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row except maps and variants, which Spark cannot hash."""
    hashable_cols = (
        name for name, dtype in df.dtypes if not re.search(r"\b(map<|variant\b)", dtype)
    )
    return xxhash64(*map(quoted, hashable_cols))
