"""Online training of a classifier on the streaming feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsdesk import files
from newsdesk.cluster import staged
from newsdesk.defaults import N_CLASSES
from newsdesk.operators.classifiers import predict
from newsdesk.operators.corpus import filter_labelled, with_tokens
from newsdesk.operators.joins import join_skewed_lookup
from newsdesk.operators.online import STEPS_PER_BATCH, OnlineLogisticRegression
from newsdesk.plans import inputs
from newsdesk.sources.checkpoints import read_arrays, write_arrays
from newsdesk.sources.model_store import load_tfidf, save_linear
from newsdesk.sources.versions import VersionStore, resolve_output_folder, publishing
from newsdesk.streaming import runner


def stream_train_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_classes: int = N_CLASSES,
    steps_per_batch: int = STEPS_PER_BATCH,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Train a logistic regression incrementally on labelled messages and score the test split.

    Features use the saved vocabulary and IDF values. Messages for test articles are excluded from
    training. The model is checkpointed to ``learner`` with its last batch id, so a batch replayed
    after a restart is not applied twice. It is also published as ``model`` in the results for the
    scoring jobs. Each of the ``steps_per_batch`` steps makes a full pass over the micro-batch.
    """
    root = resolve_output_folder(spark, output_dir)
    tfidf = load_tfidf(spark, model_dir or data_dir)
    test_df = inputs.read_articles(spark, data_dir, "test")
    checkpoint_store = VersionStore(spark, files.join(root, "learner"))

    def restore_checkpoint() -> tuple[OnlineLogisticRegression, int]:
        latest = checkpoint_store.latest()
        if latest is None:
            return OnlineLogisticRegression.from_zero(tfidf, n_classes), -1
        arrays = read_arrays(spark, latest.path)
        metadata = latest.notes
        learner = OnlineLogisticRegression(
            tfidf, **arrays, n_learned=metadata["n_learned"]
        )
        return learner, metadata["batch_id"]

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully consume every batch, even a replayed one, so the query can commit its state.
        with staged(batch_df.drop("text")) as messages_df:
            learner, last_batch_id = restore_checkpoint()
            if batch_id <= last_batch_id:
                return
            # Messages may be heavily skewed toward one article, so shuffle only distinct ids.
            article_ids_df = messages_df.select("row_id").distinct()
            with staged(
                article_ids_df.join(test_df.select("row_id", "split"), "row_id")
            ) as held_out_df:
                train_df = join_skewed_lookup(
                    messages_df, held_out_df, "row_id"
                ).filter(col("split").isNull())
                learner.learn(train_df, steps_per_batch)
        with checkpoint_store.publish(
            {"batch_id": batch_id, "n_learned": learner.n_learned}
        ) as folder:
            write_arrays(
                spark, folder, weights=learner.weights, evidence=learner.evidence
            )
        checkpoint_store.discard_own(keep=[checkpoint_store.latest().name])

    feed_df = filter_labelled(
        runner.read_stream(spark, data_dir, "news_feed", files_per_batch), n_classes
    )
    deduplicated_df = runner.deduplicate_stream(
        feed_df.select("message_id", "row_id", "label", "text"), ["message_id"]
    )
    runner.for_each_batch(with_tokens(deduplicated_df, "text"), root, train_on_batch)

    learner, _ = restore_checkpoint()
    with publishing(spark, root) as folder:
        save_linear(spark, learner.classifier(), files.join(folder, "model"))
    n_learned = lit(learner.n_learned).cast("long").alias("n_learned")
    scored_df = predict(
        filter_labelled(inputs.tokenize_articles(test_df), n_classes),
        learner.classifier(),
    )
    return scored_df.select("row_id", "label", "prediction", n_learned)
