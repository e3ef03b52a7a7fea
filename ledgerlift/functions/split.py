"""A seeded, partition-independent train/holdout assignment.

An account is in the holdout set when the first 8 hex digits of
``md5('<seed>:<account_id>')``, read as an unsigned 32-bit integer and divided
by 2**32, fall below the holdout share. The rule depends only on the seed and
the account, so it is the same however the data is partitioned and whatever
other accounts exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TEST_SHARE = 0.2


def holdout_flag(account: Column | str = "account_id", seed: int = SEED, share: float = TEST_SHARE) -> Column:
    acc = F.col(account) if isinstance(account, str) else account
    digest = F.md5(F.concat(F.lit(f"{seed}:"), acc))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(1 << 32))
    return u < F.lit(share)
