"""Column expressions for embeddings. Arithmetic uses double precision regardless of the stored type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)

_INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < _INFINITY


def is_finite_vector(vector: Column | str, dim: int) -> Column:
    """Check whether the vector has exactly ``dim`` elements, all finite."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    no_nulls = array_contains(vector, lit(_INFINITY).cast("float")).isNotNull()
    all_finite = is_finite(array_max(vector)) & is_finite(array_min(vector))
    return coalesce((array_size(vector) == dim) & no_nulls & all_finite, lit(False))


def is_nonzero(vector: Column | str) -> Column:
    """Check whether the vector has at least one nonzero element."""
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def is_normalizable(vector: Column | str, dim: int) -> Column:
    """Check whether the vector can be normalized: it has ``dim`` finite elements, not all zero."""
    return is_finite_vector(vector, dim) & is_nonzero(vector)


def zeros(dim: int, element_type: str = "float") -> Column:
    """Return a zero vector with ``dim`` elements."""
    return array_repeat(lit(0).cast(element_type), dim)


def finite_vector_or_zeros(vector: str, dim: int) -> Column:
    """Return the vector, or zeros if it is null, has the wrong dimension or has null or non-finite elements."""
    return when(is_finite_vector(vector, dim), col(vector)).otherwise(zeros(dim))


def joined(*vectors: Column | str) -> Column:
    """Concatenate the vectors, treating null vectors as empty."""
    return concat(*[coalesce(vector, array()) for vector in vectors])


def length_or_zero(values: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if either vector is null or the dimensions differ."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x, sqrt)


def scale_vector(vector: Column | str, factor: Column) -> Column:
    """Multiply the vector by ``factor``, which is evaluated once per row rather than once per element."""
    return zip_with(
        vector,
        array_repeat(factor.cast("double"), array_size(vector)),
        lambda a, b: a * b,
    )


def normalize_vector(vector: Column | str) -> Column:
    """L2-normalize the vector, leaving a zero vector unchanged."""
    return scale_vector(vector, coalesce(try_divide(lit(1.0), norm(vector)), lit(0.0)))


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity, or null if either vector is null or zero, or the dimensions differ."""
    return try_divide(dot(left, right), norm(left) * norm(right))
