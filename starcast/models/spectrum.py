"""The largest singular values of a sparse user-by-movie matrix."""

from dataclasses import dataclass

from pyspark.mllib.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from starcast.operators.joins import lookup
from starcast.operators.numbering import add_row_index
from starcast.operators.pairs import partition_by_user
from starcast.sources.scratch import cached, spill


@dataclass(frozen=True)
class Spectrum:
    """The largest singular values and the sum of squares of all singular values."""

    largest: list[float]
    total_squares: float


def compute_spectrum(cells: DataFrame, count: int) -> Spectrum:
    """Compute up to ``count`` singular values from (``user_id``, ``movie_id``, ``value``) cells.

    Each movie is one matrix column. The matrix stays on the executors; Spark's solver holds about
    ``3 * count`` vectors on the driver, each with one element per movie.
    """
    observation = Observation()
    cells = spill(
        cells.observe(
            observation, expr("count(*) AS n"), expr("sum(value * value) AS squares")
        )
    )
    n_cells = observation.get["n"]
    total_squares = observation.get["squares"]
    if not n_cells:
        return Spectrum([], 0.0)
    movies = add_row_index(
        cells.select("movie_id").distinct(), ["movie_id"], "movie_no"
    )
    indexed = lookup(cells, movies, ["movie_id"])
    entries = indexed.selectExpr("user_id", "int(movie_no) AS slot", "value")
    entries = partition_by_user(entries, n_cells)
    n_movies = movies.n_rows
    with cached(_sparse_rows(entries, n_movies)) as rows:
        n_users = rows.count()
        count = min(count, n_users, n_movies)
        singular_values = (
            RowMatrix(rows, n_users, n_movies).computeSVD(count).s
            if total_squares
            else []
        )
    # Pad the result, since the solver omits zero singular values.
    return Spectrum(
        [*map(float, singular_values), *[0.0] * (count - len(singular_values))],
        total_squares,
    )


def _sparse_rows(entries: DataFrame, size: int) -> DataFrame:
    """Build one sparse vector of length ``size`` per user, using JSON to stay inside the JVM."""
    rows = entries.groupBy("user_id").agg(
        expr("sort_array(collect_list(struct(slot, value))) AS entries")
    )
    fields = (
        f"'type', 0, 'size', {size}, 'indices', entries.slot, 'values', entries.value"
    )
    vector_json = expr(f"to_json(named_struct('vector', named_struct({fields})))")
    return rows.select(
        from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
    )
