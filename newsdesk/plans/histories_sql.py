"""DuckDB reference queries for the loss log and history jobs."""

EPOCH_TRAIN_LOSSES = """
    SELECT run_id, epoch, count(*) AS n_batches, sum(n_rows)::BIGINT AS n_rows,
           CASE WHEN bool_and(isfinite(loss)) THEN avg(loss) END AS train_loss
    FROM (SELECT * FROM loss_log
          WHERE phase = 'train'
          QUALIFY row_number() OVER (PARTITION BY run_id, epoch, batch ORDER BY entry_id DESC) = 1)
    WHERE loss IS NOT NULL
    GROUP BY run_id, epoch
"""

_VALIDATION_LOSSES = """
    WITH latest AS (
        SELECT run_id, epoch, CASE WHEN isfinite(loss) THEN loss END AS loss FROM loss_log
        WHERE phase = 'val'
        QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY entry_id DESC) = 1),
    marked AS (
        SELECT *, loss IS NOT NULL AND NOT EXISTS (
                   FROM latest earlier
                   WHERE earlier.run_id = e.run_id AND earlier.epoch < e.epoch
                     AND earlier.loss <= e.loss) AS improves
        FROM latest e),
    spells AS (
        SELECT *, count(*) FILTER (improves) OVER (PARTITION BY run_id ORDER BY epoch) AS spell
        FROM marked)
    SELECT *,
           count(*) FILTER (NOT improves) OVER (PARTITION BY run_id, spell ORDER BY epoch) AS stale
    FROM spells
"""


def _build_early_stopping_query(patience: int) -> str:
    return f"""
        SELECT run_id, any_value(stop) AS stopped_epoch,
               max(epoch) FILTER (improves AND reached) AS best_epoch,
               min(loss) FILTER (reached) AS best_val_loss,
               count(*) FILTER (reached) AS n_epochs,
               count(*) FILTER (NOT reached) AS n_saved,
               bool_or(improves AND NOT reached) AS missed
        FROM (SELECT *, min(epoch) FILTER (stale = {patience}) OVER (PARTITION BY run_id) AS stop,
                     coalesce(epoch <= stop, true) AS reached
              FROM ({_VALIDATION_LOSSES}))
        GROUP BY run_id
    """


EARLY_STOPPING_DECISIONS = f"""
    SELECT run_id, stopped_epoch, best_epoch, best_val_loss, coalesce(n_epochs, 0)::INT AS n_epochs
    FROM (SELECT DISTINCT run_id FROM loss_log) LEFT JOIN ({_build_early_stopping_query(3)}) USING (run_id)
"""

PATIENCE_COMPARISON = " UNION ALL ".join(f"""
    SELECT {patience} AS patience, count(*) AS n_runs, count(stopped_epoch) AS n_stopped,
           coalesce(sum(n_saved), 0)::BIGINT AS epochs_saved, count(*) FILTER (missed) AS n_missed,
           avg(best_val_loss) AS mean_best_loss
    FROM ({_build_early_stopping_query(patience)})
    """ for patience in range(1, 6))

HISTORY_DOCUMENTS = f"""
    SELECT run_id,
           (SELECT coalesce(list(train_loss ORDER BY epoch), []) FROM ({EPOCH_TRAIN_LOSSES}) t
            WHERE t.run_id = r.run_id AND coalesce(epoch <= stopped_epoch, true)) AS train_loss,
           (SELECT coalesce(list(loss ORDER BY epoch), []) FROM ({_VALIDATION_LOSSES}) v
            WHERE v.run_id = r.run_id AND coalesce(epoch <= stopped_epoch, true)) AS val_loss,
           stopped_epoch
    FROM ({EARLY_STOPPING_DECISIONS}) r
"""

LEARNING_CURVES = """
    SELECT history_id, model, epoch::INT AS epoch,
           CASE WHEN isfinite(train_loss[epoch]) THEN train_loss[epoch] END AS train_loss,
           CASE WHEN isfinite(val_loss[epoch]) THEN val_loss[epoch] END AS val_loss,
           epoch IS NOT DISTINCT FROM stopped_epoch AS is_stop
    FROM (SELECT *, generate_subscripts(train_loss, 1) AS epoch FROM run_histories)
"""

BEST_EPOCH_GAPS = """
    SELECT history_id, model, list_position(val_loss, best)::INT AS best_epoch,
           best AS best_val_loss, len(val_loss)::INT AS last_epoch,
           CASE WHEN isfinite(val_loss[-1]) THEN val_loss[-1] - best END AS gap,
           row_number() OVER (PARTITION BY model ORDER BY best, history_id) AS place
    FROM (SELECT *, list_min([loss FOR loss IN val_loss IF isfinite(loss)]) AS best
          FROM run_histories)
    WHERE best IS NOT NULL
"""
