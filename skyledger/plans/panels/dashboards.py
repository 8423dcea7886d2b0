"""The panels of the resource, cost, database and traffic dashboards."""

from __future__ import annotations

from skyledger.operators.cost_points import COST_PREFIX
from skyledger.operators.dashboards import DAY, HOUR, Panel, named
from skyledger.operators.database import DB_PREFIX
from skyledger.plans.traffic import TRAFFIC_PREFIX

LOG_EVENTS, LOG_ERRORS = "logs.events", "logs.errors"
RUN_PREFIX = "database.runs."
RUN_COUNTS = ("processed", "failed", "skipped", "sent", "unsent")

MONTH = 31 * 24  # hours
PERIOD = ("billing_period",)

# Metrics shown by hour and resource: service, metric, statistic in the point's name.
HOURLY = [
    ("lambda", "Invocations", "Sum"), ("lambda", "Errors", "Sum"), ("lambda", "Duration", "Average"),
    ("lambda", "Throttles", "Sum"), ("lambda", "ConcurrentExecutions", "Maximum"),
    ("apigateway", "Count", "Sum"), ("apigateway", "4XXError", "Sum"), ("apigateway", "5XXError", "Sum"),
    ("apigateway", "Latency", "Average"), ("apigateway", "IntegrationLatency", "Average"),
    ("s3", "GetRequests", "Sum"), ("s3", "PutRequests", "Sum"), ("s3", "DeleteRequests", "Sum"),
    ("s3", "4xxErrors", "Sum"), ("s3", "5xxErrors", "Sum"),
    ("dynamodb", "ConsumedReadCapacityUnits", "Sum"), ("dynamodb", "ConsumedWriteCapacityUnits", "Sum"),
    ("dynamodb", "ThrottledRequests", "Sum"), ("dynamodb", "ReadThrottleEvents", "Sum"),
    ("dynamodb", "WriteThrottleEvents", "Sum"), ("dynamodb", "SuccessfulRequestLatency", "Average"),
    ("stepfunctions", "ExecutionsStarted", "Sum"), ("stepfunctions", "ExecutionsSucceeded", "Sum"),
    ("stepfunctions", "ExecutionsFailed", "Sum"), ("stepfunctions", "ExecutionThrottled", "Sum"),
    ("stepfunctions", "ExecutionTime", "Average"),
]
HOW = {"Sum": "sum", "Average": "mean", "Maximum": "max"}


def _resources() -> list[Panel]:
    board, by = "resources", ("resource_id",)
    states = {s: f"aws.stepfunctions.Executions{s}.Sum" for s in ("Started", "Succeeded", "Failed", "Aborted", "TimedOut")}
    show = lambda title, *metrics, **more: Panel(board, title, {m.split(".")[2]: m for m in metrics}, **more)
    panels = [show(f"{service} {metric} by hour", f"aws.{service}.{metric}.{stat}", how=HOW[stat], by=by, step=HOUR)
              for service, metric, stat in HOURLY]
    panels += [show(f"{kind} capacity, provisioned and consumed", f"aws.dynamodb.Provisioned{kind}CapacityUnits.Average",
                    f"aws.dynamodb.Consumed{kind}CapacityUnits.Sum", how="mean", by=by, step=HOUR) for kind in ("Read", "Write")]
    return panels + [
        show("lambda error percent", "aws.lambda.Errors.Sum", "aws.lambda.Invocations.Sum", by=by, percent=True),
        show("s3 bucket bytes", "aws.s3.BucketSizeBytes.Direct", how="latest", by=("bucket",)),
        show("s3 bucket objects", "aws.s3.NumberOfObjects.Direct", how="latest", by=("bucket",)),
        show("dynamodb SystemErrors", "aws.dynamodb.SystemErrors.Sum", by=by),
        show("dynamodb UserErrors", "aws.dynamodb.UserErrors.Sum", by=by),
        show("stepfunctions success percent", states["Succeeded"], states["Started"], by=by, percent=True),
        show("stepfunctions aborted and timed out", states["Aborted"], states["TimedOut"], by=by),
        Panel(board, "stepfunctions outcomes", states),
        Panel(board, "log events by group and hour", {"events": LOG_EVENTS}, by=("log_group",), step=HOUR),
        Panel(board, "log events", {"events": LOG_EVENTS}),
        Panel(board, "log groups seen", {"groups": LOG_EVENTS}, how="count", by=("log_group",)),
        Panel(board, "function log events by hour", {"events": LOG_EVENTS}, by=("log_group",), step=HOUR, only=("of_function", "true")),
        Panel(board, "log errors by group and hour", {"errors": LOG_ERRORS}, by=("log_group",), step=HOUR),
    ]


def _cost(services: list[str]) -> list[Panel]:
    def show(title: str, metric: str, by: tuple[str, ...] = (), hours: int = 72, how: str = "latest", **more) -> Panel:
        return Panel("cost", title, {"cost": COST_PREFIX + metric}, how, by, hours, **more)

    daily = {"hours": MONTH, "how": "sum", "step": DAY}
    month = {"hours": MONTH, "how": "sum"}
    service = (*PERIOD, "service_name")
    panels = [
        show("month total", "summary.monthly_total", PERIOD),
        show("costliest service", "summary.service_cost", service, top=1),
        Panel("cost", "billed services", {"services": COST_PREFIX + "summary.service_cost"}, "count", ("service_name",)),
        show("newest billing period", "summary.monthly_total", PERIOD, top=1, last=True),
        show("cost by day", "daily.total_cost", **daily),
        show("month by service", "summary.service_cost", service),
        show("cost by service and day", "daily.service_cost", ("service_name",), **daily),
        show("services by cost", "summary.service_cost", service, top=50),
        show("attributed cost", "tag.app_total_cost", PERIOD, how="sum"),
        show("uncategorized cost", "tag.uncategorized_total", PERIOD),
        Panel("cost", "attributed and uncategorized cost", {"attributed": COST_PREFIX + "tag.app_total_cost",
                                                            "uncategorized": COST_PREFIX + "tag.uncategorized_total"}, by=PERIOD),
        show("applications by cost", "tag.app_total_cost", (*PERIOD, "application"), top=50),
        show("uncategorized services by cost", "tag.uncategorized_service", service, top=50),
        show("applications and services by cost", "tag.app_service_cost", (*PERIOD, "application", "service_name"), top=30),
        Panel("cost", "unblended and blended cost by service and day", named(COST_PREFIX + "service.", "unblended_cost", "blended_cost"),
              by=("service_name",), hours=MONTH, step=DAY),
        Panel("cost", "usage by service and day", named(COST_PREFIX + "service.", "usage_quantity"), by=("service_name",), hours=MONTH, step=DAY),
        show("regions by cost", "service.unblended_cost", ("region",), top=20, **month),
        show("days, services and regions by cost", "service.unblended_cost", ("date", "service_name", "region"), top=100, **month),
        show("cost by usage group and day", "usage_group.cost", ("usage_group",), **daily),
        show("usage groups by cost", "usage_group.cost", ("usage_group",), top=30, **month),
        show("services and usage groups by cost", "usage_group.cost", ("service_name", "usage_group"), top=50, **month),
    ]
    panels += [show(f"{s} by day", "daily.service_cost", only=("service", s), **daily) for s in services]
    return panels + [show(f"{s} by usage group and day", "usage_group.cost", ("usage_group",), only=("service", s), **daily)
                     for s in services]


def _database() -> list[Panel]:
    def show(title: str, *metrics: str, by: tuple[str, ...] = (), how: str = "latest", **more) -> Panel:
        return Panel("database", title, {m.split(".")[-1]: DB_PREFIX + m for m in metrics}, how, ("instance", *by), **more)

    table = ("schema", "table_name")
    panels = [show(f"{m} by table", f"table.{m}", by=table) for m in ("live_rows", "dead_rows", "total_size_bytes")]
    panels += [show(f"{m} by table and hour", f"table.{m}", by=table, how="sum", step=HOUR)
               for m in ("rows_inserted", "rows_updated", "rows_deleted")]
    panels += [show(f"{s} sessions", "connections.by_state", only=("state", s)) for s in ("active", "idle_in_transaction")]
    return panels + [
        show("size", "db.size_bytes"),
        show("sessions", "connections.total"),
        show("sessions by state and hour", "connections.by_state", by=("state",), step=HOUR),
        show("size by hour", "db.size_bytes", hours=7 * 24, step=HOUR),
        show("sequential and index scans", "table.seq_scans", "table.idx_scans", by=table, how="sum"),
        show("checkpoints by hour", "bgwriter.checkpoints_timed", "bgwriter.checkpoints_req", how="sum", step=HOUR),
        show("buffers by hour", *[f"bgwriter.buffers_{b}" for b in ("checkpoint", "clean", "backend", "alloc")], how="sum", step=HOUR),
        show("slowest statements", "statements.mean_exec_time_ms", by=("query",), top=10),
        Panel("database", "scheduled runs", named(RUN_PREFIX, *RUN_COUNTS), step=HOUR),
        show("calls and rows of slow statements", "statements.calls", "statements.rows", by=("query",), how="sum"),
    ]


def _traffic() -> list[Panel]:
    def show(title: str, metric: str, *by: str, **more) -> Panel:
        return Panel("traffic", title, {metric.split(".")[-1]: TRAFFIC_PREFIX + metric}, more.pop("how", "latest"), by, **more)

    summary = ("total_requests", "unique_ips", "avg_daily", "mobile_pct", "desktop_pct", "peak_hour", "error_rate", "cache_hit_pct", "https_pct")
    return [
        *[show(m.replace("_", " "), f"summary.{m}") for m in summary],
        Panel("traffic", "summary", named(TRAFFIC_PREFIX + "summary.", *summary[:6]), "latest"),
        show("requests by day", "traffic.daily.requests", how="sum", hours=9 * 24, step=DAY),
        show("requests by hour of day", "traffic.hourly.requests", "hour"),
        show("devices", "devices.pct", "device"), show("browsers", "browsers.pct", "browser"), show("operating systems", "os.pct", "os"),
        show("methods", "http.methods.pct", "method"), show("status classes", "http.status.count", "status_code"),
        show("pages", "pages.visits", "page", top=10), show("countries", "geo.requests", "country", top=8),
        show("mean response bytes", "response.avg_size_bytes"), show("mean response seconds", "response.avg_time_seconds"),
    ]


def all_panels(services: list[str]) -> list[Panel]:
    """Every panel; each of the ``services`` (product codes) gets cost panels of its own."""
    return [*_resources(), *_cost(services), *_database(), *_traffic()]
