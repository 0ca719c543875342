"""Sprint analytics on Spark.

From a history of issue-tracker snapshots and a capacity plan, the package
works out the current state of every issue and computes workload,
completion, capacity utilisation, scope creep and allocation findings per
sprint, manager and team member.  It turns those results into routed HTML
reports with optional model commentary, stored in an outbox table.

Every function takes and returns DataFrames (or builds Columns), so a whole
run is one logical plan that Catalyst optimises and Spark distributes.
"""

from sprintscope.config import Vocabulary, DEFAULT_VOCABULARY

__all__ = ["Vocabulary", "DEFAULT_VOCABULARY"]
