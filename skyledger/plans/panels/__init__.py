"""The shared metric point table, delivery of its payloads, and cross-area panels.

``metric_points_union`` brings every collector's points into one
``metric_points`` table (duplicates kept), each tagged with the attribute its
dashboards filter on (``source`` or ``service.name``).  ``batch_delivery``
sends cost point and log payloads and returns the receipts; ``run_summary``
aggregates receipts per run and source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import DAY_MS, hour_start
from skyledger.operators import dashboards as DB
from skyledger.operators import delivery as DL
from skyledger.operators import resources as RS
from skyledger.operators import traffic as T
from skyledger.operators.frames import union_all
from skyledger.plans import cost, database, logs, resources, traffic
from skyledger.plans.panels import dashboards
from skyledger.session import checkpoint_root
from skyledger.sources.rules import rules_of
from skyledger.sources.tables import Tables

RUN_AS_OF = "2027-01-01T00:00:00Z"
