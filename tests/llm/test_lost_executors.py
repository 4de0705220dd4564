"""Tests that operators return the same rows after losing shuffle output, as happens on executor failure."""

import random
import threading
from contextlib import contextmanager

import numpy as np
import pytest

from demandcast.llm.embedding_dedup import cluster_by_embedding
from demandcast.llm.jaccard import cluster_by_jaccard
from demandcast.llm.lm_scoring import cross_entropy_difference
from demandcast.llm.packing import pack_documents
from demandcast.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from demandcast.llm.resampling import resample
from demandcast.llm.search import SearchIndex
from demandcast.llm.sharding import shard_documents
from demandcast.llm.token_counts import count_tokens
from demandcast.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import assert_same_table, make_df, settings
from tests.llm.corpus import documents, generate_prose

MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all map output once during each job, and assert that at least one stage was retried."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_jobs = set()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    executor_id = sc.getConf().get("spark.executor.id")

    def inject_shuffle_loss():
        while not stop_event.wait(0.001):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_jobs.update(new_jobs)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    stages = [
        status_tracker.getStageInfo(stage_id)
        for job in map(status_tracker.getJobInfo, affected_jobs)
        if job
        for stage_id in job.stageIds
    ]
    assert any(stage.currentAttemptId > 0 for stage in stages if stage)


def make_near_duplicates(spark):
    rng = random.Random(30)
    originals = [generate_prose(rng, 120) for _ in range(40)]
    return documents(spark, [(n, f"{originals[n % 40]} {n % 3}") for n in range(200)])


def near_duplicates(spark):
    return cluster_by_jaccard(make_near_duplicates(spark))


def packing(spark):
    packed_df = pack_documents(
        make_near_duplicates(spark),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
        512,
    )
    return packed_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")


def sharding(spark):
    return shard_documents(make_near_duplicates(spark), n_shards=5)


def lm_scores(spark):
    docs_df = make_near_duplicates(spark)
    return cross_entropy_difference(docs_df, docs_df.filter("doc_id < 60"))


def similar_embeddings(spark):
    rng = np.random.default_rng(31)
    vectors = np.tile(rng.normal(size=(40, 16)), (5, 1)) + rng.normal(
        0, 0.05, (200, 16)
    )
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    return cluster_by_embedding(
        make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    )


def resampling(spark):
    return resample(
        make_near_duplicates(spark), make_near_duplicates(spark).filter("doc_id < 3")
    )


def token_counts(spark):
    return count_tokens(
        make_near_duplicates(spark),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        chunk_bytes=256,
        overlap_bytes=32,
    )


def search(spark):
    return SearchIndex.build(make_near_duplicates(spark)).search(
        make_near_duplicates(spark), k=3, id_column="doc_id"
    )


@pytest.mark.parametrize(
    "job",
    [
        near_duplicates,
        packing,
        sharding,
        lm_scores,
        similar_embeddings,
        resampling,
        token_counts,
        search,
    ],
)
def test_lost_shuffle_output_is_recomputed_to_the_same_result(spark, job):
    with settings(spark, MULTI_PARTITION_SETTINGS):
        expected = job(spark).toArrow()
        with losing_shuffle_output(spark):
            actual = job(spark).toArrow()
    assert_same_table(actual, expected)
