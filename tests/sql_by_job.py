"""Map each job to the reference SQL query that defines its expected result."""

from newsdesk.plans import (
    errors,
    errors_sql,
    histories,
    histories_sql,
    metrics,
    metrics_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    vocabulary,
    vocabulary_sql,
)
from newsdesk.streaming import feed, feed_sql, monitoring, monitoring_sql

SQL_BY_JOB = {
    preparation.clean_text: preparation_sql.CLEANED_TEXTS,
    preparation.tokenize_corpus: preparation_sql.TOKEN_LISTS,
    preparation.encode_with_saved_vocab: preparation_sql.IDS_FROM_SAVED_VOCABULARY,
    preparation.featurize_corpus: preparation_sql.IDS_FROM_FITTED_VOCABULARY,
    preparation.featurize_long_documents: preparation_sql.LONG_DOCUMENT_IDS,
    preparation.tfidf_vectors: preparation_sql.TFIDF_WEIGHTS,
    vocabulary.token_counts: vocabulary_sql.TOKEN_COUNTS,
    vocabulary.build_vocabulary: vocabulary_sql.VOCABULARY,
    vocabulary.refresh_vocabulary: vocabulary_sql.VOCABULARY_CHANGES,
    vocabulary.vocabulary_coverage: vocabulary_sql.COVERAGE,
    vocabulary.sequence_length_costs: vocabulary_sql.LENGTH_COSTS,
    vocabulary.unknown_tokens_by_outlet: vocabulary_sql.UNKNOWN_TOKENS_BY_OUTLET,
    vocabulary.top_tokens_per_class: vocabulary_sql.DISTINCTIVE_CLASS_TOKENS,
    scoring.score_linear: scoring_sql.LINEAR_SCORES,
    metrics.predict_classes: metrics_sql.PREDICTED_CLASSES,
    metrics.rank_models: metrics_sql.MODEL_RANKING,
    metrics.per_class_metrics: metrics_sql.CLASS_METRICS,
    metrics.confusion_matrix: metrics_sql.CONFUSION_COUNTS,
    metrics.confusion_normalized: metrics_sql.NORMALIZED_CONFUSION,
    metrics.cross_entropy: metrics_sql.CROSS_ENTROPY,
    metrics.compare_model_pairs: metrics_sql.MODEL_PAIRS,
    metrics.metrics_by_outlet: metrics_sql.METRICS_BY_OUTLET,
    metrics.accuracy_by_length: metrics_sql.ACCURACY_BY_LENGTH,
    errors.publish_results: errors_sql.PUBLISHED_RESULTS,
    errors.export_misclassified: errors_sql.TEST_ERRORS,
    errors.check_score_alignment: errors_sql.SCORE_ALIGNMENT,
    errors.hard_articles: errors_sql.HARD_ARTICLES,
    errors.worst_errors: errors_sql.WORST_ERRORS,
    errors.error_category_tokens: errors_sql.DISTINCTIVE_CONFUSION_TOKENS,
    histories.epoch_train_loss: histories_sql.EPOCH_TRAIN_LOSSES,
    histories.early_stopping: histories_sql.EARLY_STOPPING_DECISIONS,
    histories.patience_sweep: histories_sql.PATIENCE_COMPARISON,
    histories.export_histories: histories_sql.HISTORY_DOCUMENTS,
    histories.learning_curves: histories_sql.LEARNING_CURVES,
    histories.best_epoch_gap: histories_sql.BEST_EPOCH_GAPS,
    feed.stream_ingest_corpus: feed_sql.ACCEPTED_LINES,
    feed.stream_encode_feed: feed_sql.ENCODED_MESSAGES,
    feed.stream_token_counts: feed_sql.FEED_TOKEN_COUNTS,
    feed.stream_unknown_rate: feed_sql.DAILY_UNKNOWN_RATE,
    monitoring.stream_daily_metrics: monitoring_sql.DAILY_METRICS,
    monitoring.stream_misclassified: monitoring_sql.ERRORS_WITH_TEXT,
    monitoring.stream_early_stopping: histories_sql.EARLY_STOPPING_DECISIONS,
}
