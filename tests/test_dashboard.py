"""Dashboard and ML jobs return the same results from published marts as from the raw table."""

import pytest

from sparkmart.jobs import discover_jobs
from sparkmart.plans import dashboard
from sparkmart.plans.build.models import rebuild_models
from sparkmart.plans.learning.gaps import impute_missing_weight, predict_breed_group
from sparkmart.plans.learning.size_and_life_span import (
    cluster_size_lifespan,
    fit_lifespan_model,
)
from sparkmart.specifications import list_specifications
from tests.comparison import assert_matches_specification
from tests.frames import has_same_rows

JOBS = [
    job
    for name, job in discover_jobs().items()
    if job.__module__.startswith(dashboard.__name__) and name in list_specifications()
]


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("published")
    rebuild_models(spark, awkward_dir, str(output_dir), "prod")
    return str(output_dir / "prod")


@pytest.mark.parametrize("job", JOBS)
def test_query_on_published_marts_matches_specification(
    spark, awkward_dir, published, job
):
    assert_matches_specification(job(spark, published), awkward_dir, job.__name__)


@pytest.mark.parametrize(
    "job",
    [
        predict_breed_group,
        impute_missing_weight,
        cluster_size_lifespan,
        fit_lifespan_model,
    ],
)
def test_ml_results_match_for_published_marts_and_raw_table(
    spark, awkward_dir, published, job
):
    assert has_same_rows(job(spark, published), job(spark, awkward_dir))
