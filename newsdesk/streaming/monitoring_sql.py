"""DuckDB SQL equivalents of the monitoring jobs' output tables."""

from newsdesk.plans.errors_sql import LABEL_NAME_COLUMNS
from newsdesk.plans.inputs_sql import PREDICTIONS, build_metrics_query

_PREDICTIONS_WITH_DAY = f"SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS scored_day FROM ({PREDICTIONS})"

DAILY_METRICS = build_metrics_query(_PREDICTIONS_WITH_DAY, "model, scored_day")

ERRORS_WITH_TEXT = f"""
    SELECT model, row_id, scored_at, {LABEL_NAME_COLUMNS}, split IS NOT NULL AS article_found,
           description
    FROM ({PREDICTIONS})
    LEFT JOIN (SELECT row_id, split, description FROM news_articles) USING (row_id)
    WHERE prediction <> label
"""
