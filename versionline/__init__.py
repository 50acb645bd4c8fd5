"""versionline: Type 2 (slowly changing) history tables on Spark.

The package keeps versioned client address histories: it merges batches of
reported moves into a stored history (two merge modes), audits and profiles
stored histories, attaches versions to facts such as parcels, and runs the
same merges over a streaming feed.  Functions take and return DataFrames and
use Spark's built-in operators.  Some save an intermediate result that several
parts of a plan read, and so start a job when called.
"""

from versionline.operators.merge import rejected_updates, scd2_merge, scd2_merge_compat, scd2_merge_timeline
from versionline.spec import CLIENT_ADDRESS, HistorySpec

__all__ = [
    "HistorySpec",
    "CLIENT_ADDRESS",
    "scd2_merge",
]
