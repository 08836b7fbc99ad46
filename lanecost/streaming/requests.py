"""Score planned shipments as they arrive."""

from pyspark.sql.streaming import StreamingQuery

from lanecost.functions.columns import with_derived_columns
from lanecost.jobs.training import load_risk_model
from lanecost.operators.risk.model import RiskModel
from lanecost.operators.risk.requests import if_accepted, validate_requests
from lanecost.operators.risk.scoring import risk_tier
from lanecost.sources.workspace import Workspace
from lanecost.streaming.feeds import FileStreamSource, start_append_stream

LIVE_SCORES = "live_scores"


def stream_scores(
    workspace: Workspace, feed: FileStreamSource, model: RiskModel | None = None
) -> StreamingQuery:
    """Append one row per request to ``live_scores``, using the saved risk model unless ``model`` is given."""
    model = model or load_risk_model(workspace)
    scored = model.score(
        validate_requests(feed.read(workspace.spark, "score_requests"))
    )
    results = scored.selectExpr(
        "request_id",
        "requested_at",
        "status",
        f"{if_accepted('probability')} AS probability",
    )
    return start_append_stream(
        workspace,
        LIVE_SCORES,
        with_derived_columns(results, risk_tier=risk_tier("probability")),
        feed,
    )
