"""pelikan: Spark-native analytics for a mobile operator's daily data.

Three workloads, each built from DataFrame operators:

* revenue recognition: daily usage, data-quota, pay-per-use, digital and
  breakage revenue merged into one exact-decimal ledger (``plans.revenue``);
* mobility and tourism: home/work inference, stays, trips, visits and
  overnight locations from location pings (``plans.mobility``, ``plans.tourism``);
* customer feedback: selection, cleaning, distributed scoring and labelling
  (``plans.feedback``).

Operators take and return DataFrames; writers are kept apart in ``sources``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
