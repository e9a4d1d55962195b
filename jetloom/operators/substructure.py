"""Jet substructure features, computed from valid jets' constituents in the eta-phi plane."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jetloom.batches import Batches, map_batches, to_ndarray
from jetloom.frames import aggregate, evaluate_once
from jetloom.schema import PT, ROW_KEY

_ANGLES = ("j1_etarel", "j1_phirel")
_MAX_PAIRS_PER_BATCH = 2**19
_WHOLE_JET = -1


def compute_mean_images(
    jets: DataFrame, n_bins: int = 100, reach: float = 0.8
) -> DataFrame:
    """Compute the jet count and mean pT per jet for each split, class and non-empty pixel.

    The image has ``n_bins`` pixels per side and extends ``reach`` from the jet axis in rotated
    coordinates. Out-of-range constituents are clipped to the edge. A sentinel pixel counts the
    jets of each split and class in the same pass.
    """
    half_bins = n_bins // 2
    bins_per_unit = f"{n_bins / (2 * reach)!r}D"
    clip_template = f"least(greatest({bins_per_unit} * {{}}, {-half_bins}), {n_bins - half_bins - 1})"
    bin_template = f"(int(floor({clip_template})) + {half_bins})"
    pixel_expr = (
        f"{bin_template.format('eta')} * {n_bins} + {bin_template.format('phi')}"
    )
    jets = evaluate_once(
        jets.select("split", "label", PT, "j1_etarot", "j1_phirot"),
        "pixel",
        f"array_append(zip_with(j1_etarot, j1_phirot, (eta, phi) -> {pixel_expr}), {_WHOLE_JET})",
    )
    pixel_totals = aggregate(
        jets.selectExpr("*", "posexplode(pixel) AS (slot, at)"),
        ["split", "label", "at"],
        "count_if(array_position(pixel, at) = slot + 1) AS hit_jets",
        f"sum(double(get({PT}, slot))) AS pt",
    )
    class_count_expr = "max(hit_jets) OVER (PARTITION BY split, label)"
    pixel_means = pixel_totals.selectExpr(
        "*", f"pt / {class_count_expr} AS mean_pt"
    ).filter(f"at <> {_WHOLE_JET}")
    return pixel_means.selectExpr(
        "split",
        "label",
        f"int(at DIV {n_bins}) AS eta_bin",
        f"at % {n_bins} AS phi_bin",
        "hit_jets",
        "mean_pt",
    )


def compute_energy_correlations(jets: DataFrame) -> DataFrame:
    """Compute each jet's two- and three-point energy correlations and the ratios ``c2`` and ``d2``.

    Each correlation sums the product of pT fractions and pairwise distances over all constituent
    pairs or triples. The ratios are null if ``e2`` is 0. No shuffle is required.
    """
    correlations = map_batches(
        jets.select(*ROW_KEY, "split", "label", PT, *_ANGLES),
        _correlate_batches,
        "shard_file string, shard_row bigint, split string, label tinyint, e2 double, e3 double",
    )
    return correlations.selectExpr(
        "*", "try_divide(try_divide(e3, e2), e2) AS c2", "try_divide(c2, e2) AS d2"
    )


def _correlate_batches(batches: Batches) -> Batches:
    """Append ``e2`` and ``e3`` to each batch, grouping jets by multiplicity to avoid padding."""
    for batch in batches:
        sizes = batch[PT].value_lengths().to_numpy()
        correlations = np.zeros((2, len(batch)))
        for size in np.unique(sizes[sizes > 1]).tolist():
            indices = np.flatnonzero(sizes == size)
            chunk_size = max(1, _MAX_PAIRS_PER_BATCH // size**2)
            for chunk in np.split(indices, range(chunk_size, len(indices), chunk_size)):
                arrays = (
                    to_ndarray(batch[name].take(chunk)) for name in (PT, *_ANGLES)
                )
                correlations[:, chunk] = _correlate(
                    *(values.astype(np.float64) for values in arrays)
                )
        keys = batch.drop_columns([PT, *_ANGLES])
        yield keys.append_column("e2", pa.array(correlations[0])).append_column(
            "e3", pa.array(correlations[1])
        )


def _correlate(
    pt: np.ndarray, eta: np.ndarray, phi: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``e2`` and ``e3`` for jets of equal multiplicity.

    Each triple is a closed walk of length three, so the sum over triples can be computed from the
    trace of the cubed pT-weighted distance matrix.
    """
    pt_fractions = pt / pt.sum(axis=1, keepdims=True)
    distances = np.sqrt(
        sum((angle[:, :, None] - angle[:, None, :]) ** 2 for angle in (eta, phi))
    )
    weighted_dist = distances * pt_fractions[:, None, :]
    e2 = np.einsum("ja,jab->j", pt_fractions, weighted_dist) / 2
    return e2, np.einsum("jab,jba->j", weighted_dist @ weighted_dist, weighted_dist) / 6
