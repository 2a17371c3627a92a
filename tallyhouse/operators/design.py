"""A row-distributed sparse design matrix and a solver for its linear systems.

The number of terms is unbounded. Only vectors with one value per term and a fixed-size square
block are collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.functions.columns import sum_columns

# Number of leading terms preconditioned as a block; the rest use diagonal preconditioning. This
# affects only the number of iterations needed to converge.
TERMS_PER_BLOCK = 256

MOST_PASSES = 5_000

# A squared residual norm this small is rounding error, regardless of the right-hand side.
ZERO_TOLERANCE = 1e-22

# Eigenvalues of the unit-scaled block below this threshold are treated as rounding error.
RANK_TOLERANCE = 1e-12

Kernel = Callable[[SimpleNamespace], np.ndarray]


@dataclass(frozen=True)
class DesignMatrix:
    """A matrix with one column per term. ``terms`` should list the most frequent first.

    ``rows`` has ``entries``, an array of ``(term, value)`` structs, and any numeric columns. It is
    read once per pass and should be materialised. Null is a valid term.

    A kernel receives a batch of rows that exposes the numeric columns as attributes,
    ``times(vector)`` for ``X @ vector`` and ``transposed(values)`` for ``X.T @ values``. Define
    kernels inside a function, so they are pickled by value and executors do not need this package.
    """

    rows: DataFrame
    terms: Sequence[str | None]

    def total(self, kernel: Kernel, size: int) -> np.ndarray:
        """Apply ``kernel`` to every batch and sum the resulting vectors of length ``size``."""
        terms = pa.array(self.terms, pa.string())
        numeric_columns = [name for name in self.rows.columns if name != "entries"]

        def unpack_batch(batch: pa.RecordBatch) -> SimpleNamespace:
            entries = batch["entries"].flatten()
            row_idx = np.repeat(np.arange(len(batch)), batch["entries"].value_lengths())
            col_idx = pc.index_in(
                entries.field("term"), terms, skip_nulls=False
            ).to_numpy()
            data = np.asarray(entries.field("value"), float)
            return SimpleNamespace(
                cells=(row_idx, col_idx, data),
                times=lambda vector: np.bincount(
                    row_idx, data * vector[col_idx], len(batch)
                ),
                transposed=lambda values: np.bincount(
                    col_idx, data * values[row_idx], len(terms)
                ),
                **{name: np.asarray(batch[name], float) for name in numeric_columns},
            )

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (kernel(unpack_batch(batch)) for batch in batches), np.zeros(size)
            )
            nonzero_idx = np.flatnonzero(total)
            yield pa.record_batch({"cell": nonzero_idx, "value": total[nonzero_idx]})

        partial_sums = self.rows.mapInArrow(sum_partition, "cell bigint, value double")
        totals = partial_sums.groupBy("cell").agg(*sum_columns("value")).toArrow()
        result = np.zeros(size)
        result[totals["cell"].to_numpy()] = totals["value"].to_numpy()
        return result

    def solve(
        self,
        diagonal: np.ndarray,
        row_weights: Kernel,
        side: np.ndarray,
        tolerance: float = 1e-11,
    ) -> np.ndarray:
        """Solve ``(diag(diagonal) + X' diag(row_weights) X) x = side`` by conjugate gradients.

        The matrix must be positive semidefinite. If it is singular, one solution is returned.
        """

        def matvec(vector: np.ndarray) -> np.ndarray:
            def kernel(batch: SimpleNamespace) -> np.ndarray:
                return batch.transposed(row_weights(batch) * batch.times(vector))

            return diagonal * vector + self.total(kernel, len(side))

        precondition = self._preconditioner(diagonal, row_weights)
        solution = np.zeros(len(side))
        residual = side
        direction = precondition(side)
        error = residual @ direction
        error_threshold = max(tolerance**2 * error, ZERO_TOLERANCE)
        for _ in range(MOST_PASSES):
            if error <= error_threshold:
                return solution
            product = matvec(direction)
            step = error / (direction @ product)
            solution = solution + step * direction
            residual = residual - step * product
            preconditioned = precondition(residual)
            direction = preconditioned + (residual @ preconditioned) / error * direction
            error = residual @ preconditioned
        raise ArithmeticError(f"the system was not solved in {MOST_PASSES} passes")

    def _preconditioner(
        self, diagonal: np.ndarray, row_weights: Kernel
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a preconditioner that inverts the leading block and the remaining diagonal."""
        size = len(diagonal)
        block_size = min(len(diagonal), TERMS_PER_BLOCK)

        def kernel(batch: SimpleNamespace) -> np.ndarray:
            (row_idx, col_idx, data), weights = batch.cells, row_weights(batch)
            dense = np.zeros((len(weights), block_size))
            in_block = col_idx < block_size
            dense[row_idx[in_block], col_idx[in_block]] = data[in_block]
            sum_squares = np.bincount(col_idx, weights[row_idx] * data**2, size)
            return np.concatenate([sum_squares, ((dense.T * weights) @ dense).ravel()])

        sum_squares, block = np.split(self.total(kernel, size + block_size**2), [size])
        scale = 1 / np.sqrt(diagonal + abs(sum_squares))
        block = block.reshape(block_size, block_size) + np.diag(diagonal[:block_size])
        eigvals, eigvecs = np.linalg.eigh(
            block * np.outer(scale[:block_size], scale[:block_size])
        )
        eigvals = np.append(eigvals, ((diagonal + sum_squares) * scale**2)[block_size:])
        inv_eigvals = np.divide(
            1, eigvals, out=np.zeros(size), where=eigvals > RANK_TOLERANCE
        )

        def precondition(vector: np.ndarray) -> np.ndarray:
            scaled = vector * scale
            solved = (
                np.append(eigvecs.T @ scaled[:block_size], scaled[block_size:])
                * inv_eigvals
            )
            return np.append(eigvecs @ solved[:block_size], solved[block_size:]) * scale

        return precondition
