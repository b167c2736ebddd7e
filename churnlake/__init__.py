"""churnlake: churn and revenue analytics for telecom subscriber data on PySpark.

Layers: raw CSV deliveries are landed as bronze (:mod:`churnlake.sources.landing`),
cleaned into one staging row per customer (:mod:`churnlake.plans.silver`) and
modelled into gold tables and reports (:mod:`churnlake.plans.gold`,
:mod:`churnlake.plans.insights`); :mod:`churnlake.plans.refresh` runs them all.
A change feed keeps the staging table current (:mod:`churnlake.operators.changes`,
:mod:`churnlake.plans.changefeed`, :mod:`churnlake.streaming`).
"""

__version__ = "0.1.0"
