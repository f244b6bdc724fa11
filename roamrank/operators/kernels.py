"""NumPy kernels for a single tile of a similarity or matrix factorisation computation.

Spark partitions the data into tiles of bounded size; these functions only do the linear algebra
and top-k selection.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from roamrank.scaling.tasks import register_module_by_value

# Batch size for dense matrices, in rows or columns.
DENSE_STEP = 2_048
# Batch size for products of sparse entries. A single large vector can exceed it.
SPARSE_STEP = 65_536

register_module_by_value(__name__)


def _flatten_lists(lists: pa.ChunkedArray, field: str | None = None) -> np.ndarray:
    values = pc.list_flatten(lists)
    return (pc.struct_field(values, field) if field else values).to_numpy(
        zero_copy_only=False
    )


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each flattened list element."""
    return np.repeat(np.arange(len(lists)), _list_lengths(lists))


def _build_table(chunks: list[tuple], **dtypes: type) -> pa.Table:
    """Concatenate chunks, each a tuple of arrays and scalars, into the named columns."""
    chunks = [np.broadcast_arrays(*chunk) for chunk in chunks]
    return pa.table(
        {
            name: np.concatenate(
                [np.empty(0, dtype), *(chunk[i].ravel() for chunk in chunks)]
            )
            for i, (name, dtype) in enumerate(dtypes.items())
        }
    )


def _top_k_indices(similarity: np.ndarray, partners: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` positive similarities; the lower partner id wins ties."""
    score = np.floor(similarity * 1e6 + 0.5)
    cutoff = np.partition(score, -k)[-k] if len(score) > k else 0
    candidates = np.flatnonzero((score >= cutoff) & (similarity > 0))
    return candidates[np.lexsort((partners[candidates], -score[candidates]))[:k]]


def _top_k_per_row(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    """Return the row, column and value of the top ``k`` scores in each row of a dense matrix."""
    top_idx = np.argpartition(scores, -min(k, len(columns)), axis=1)[:, -k:]
    return rows[:, None], columns[top_idx], np.take_along_axis(scores, top_idx, axis=1)


class _SparseTile:
    """A tile's ``feature, own, postings`` rows, flattened into NumPy arrays."""

    def __init__(self, tile: pa.Table):
        own, postings = tile["own"], tile["postings"]
        self.features = tile["feature"].to_numpy()
        self.own_row = _parent_indices(own)
        self.own_id = _flatten_lists(own, "id")
        self.own_weight = _flatten_lists(own, "weight")
        self.is_split = _flatten_lists(own, "is_split")
        self.sizes = _list_lengths(postings)
        self.weight = _flatten_lists(postings, "weight")
        self.ends = np.cumsum(self.sizes)
        encoded = pa.array(_flatten_lists(postings, "id")).dictionary_encode()
        self.slot = encoded.indices.to_numpy()
        self.partners = encoded.dictionary.to_numpy()

    def postings_of(self, rows: np.ndarray) -> np.ndarray:
        sizes = self.sizes[rows]
        return np.repeat(self.ends[rows] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )

    def similarity_rows(self) -> Iterator[tuple]:
        """Yield each ``own`` vector's entries, partner slots, overlap counts and dot products."""
        order = np.lexsort((self.features[self.own_row], self.own_id))
        bin_by_slot = np.empty(len(self.partners), np.int64)
        for entries in np.split(order, np.flatnonzero(np.diff(self.own_id[order])) + 1):
            positive_entries = entries[self.own_weight[entries] > 0]
            rows = self.own_row[positive_entries]
            postings = self.postings_of(rows)
            products = self.weight[postings] * np.repeat(
                self.own_weight[positive_entries], self.sizes[rows]
            )
            # Use one posting per partner as its bin, so aggregating needs no sort.
            slots = self.slot[postings]
            bin_by_slot[slots] = np.arange(len(slots))
            bins = bin_by_slot[slots]
            n_shared = np.bincount(bins)
            dots = np.bincount(bins, products)
            used_bins = np.flatnonzero(n_shared)
            used_bins = used_bins[
                self.partners[slots[used_bins]] != self.own_id[entries[0]]
            ]
            yield entries, slots[used_bins], n_shared[used_bins], dots[used_bins]


def top_k_neighbours_in_tile(table: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` neighbours per unsplit row, and all partial sums for split rows."""
    tile, results = _SparseTile(table), []
    for entries, slots, n_shared, dots in tile.similarity_rows():
        first, partners = entries[0], tile.partners[slots]
        selected = (
            slice(None) if tile.is_split[first] else _top_k_indices(dots, partners, k)
        )
        results.append(
            (tile.own_id[first], partners[selected], n_shared[selected], dots[selected])
        )
    return _build_table(results, id=int, partner=int, n_shared=int, similarity=float)


def top_k_feature_matches(table: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` postings for each query (an entry of weight 0).

    Split rows produce partial sums with a null ``feature`` instead.
    """
    tile = _SparseTile(table)
    matches = []
    partial_sums = []
    values = _flatten_lists(table["postings"], "value")
    dense_row = np.zeros(len(tile.partners))
    for entries, slots, _, dots in tile.similarity_rows():
        vector_id = tile.own_id[entries[0]]
        if tile.is_split[entries[0]]:
            partial_sums.append((vector_id, tile.partners[slots], dots))
            continue
        query_rows = tile.own_row[entries[tile.own_weight[entries] == 0]]
        postings = tile.postings_of(query_rows)
        queries = np.repeat(query_rows, tile.sizes[query_rows])
        dense_row[slots] = dots
        similarity = dense_row[tile.slot[postings]]
        partners = tile.partners[tile.slot[postings]]
        dense_row[slots] = 0
        idx = np.flatnonzero(similarity)
        idx = idx[
            np.lexsort(
                (partners[idx], -np.floor(similarity[idx] * 1e6 + 0.5), queries[idx])
            )
        ]
        idx = idx[np.arange(len(idx)) - np.searchsorted(queries[idx], queries[idx]) < k]
        features = tile.features[queries[idx]]
        matches.append(
            (vector_id, features, partners[idx], values[postings[idx]], similarity[idx])
        )
    tables = [
        _build_table(
            matches, id=int, feature=int, partner=int, value=float, similarity=float
        ),
        _build_table(partial_sums, id=int, partner=int, similarity=float),
    ]
    return pa.concat_tables(tables, promote_options="default")


def pack_block(entries: pa.Table) -> pa.Table:
    """Serialise a block's ``id, feature, weight, value`` into one ``packed`` row for fast reads."""
    entries = entries.sort_by("feature")
    ids, slot = np.unique(entries["id"].to_numpy(), return_inverse=True)
    features, sizes = np.unique(entries["feature"].to_numpy(), return_counts=True)
    weight = entries["weight"].to_numpy()
    value = entries["value"].to_numpy()
    arrays = zip((ids, features, sizes, weight, value, slot), _Block.TYPES)
    packed = [array.astype(dtype).tobytes() for array, dtype in arrays]
    return pa.table({"block": entries["block"][:1], "packed": [packed]})


class _Block:
    """A packed block's entries, sorted by feature. ``slot`` is each entry's index into ``ids``."""

    TYPES = ("<i8", "<i8", "<i8", "<f8", "<f8", "<i4")

    def __init__(self, packed: pa.ListScalar):
        arrays = [
            np.frombuffer(part.as_buffer(), dtype)
            for part, dtype in zip(packed, self.TYPES)
        ]
        self.ids, self.features, self.sizes, self.weight, self.value, self.slot = arrays


class _BlockSearch:
    """Search state for a block: entries sorted by vector, and a running top ``k`` per query."""

    def __init__(self, query_block: _Block, k: int):
        order = np.argsort(query_block.slot, kind="stable")
        self.ids = query_block.ids
        self.features = query_block.features
        self.k = k
        self.slot = query_block.slot[order].astype(np.int64)
        self.weight = query_block.weight[order]
        self.feature_no = np.repeat(
            np.arange(len(query_block.sizes)), query_block.sizes
        )[order]
        self._cutoff = np.zeros(len(order))
        self._held = []
        self._room = SPARSE_STEP

    def products(self, other: _Block) -> Iterator[tuple]:
        """Compute dot products with ``other`` in batches, never splitting a vector.

        Yields each product's entry, posting and pair index, then each pair's key and dot product.
        """
        feature_idx = np.searchsorted(other.features, self.features).clip(
            max=len(other.features) - 1
        )
        matched = np.flatnonzero(
            (other.features[feature_idx] == self.features)[self.feature_no]
        )
        posting_lists = feature_idx[self.feature_no[matched]]
        slots = self.slot[matched]
        sizes = other.sizes[posting_lists]
        ends = np.cumsum(sizes)
        offsets = np.cumsum(other.sizes)[posting_lists] - ends
        split_points = np.searchsorted(ends, np.arange(0, sizes.sum(), SPARSE_STEP))
        batch_starts = np.unique(np.searchsorted(slots, slots[split_points]))
        for start, stop in itertools.pairwise([*batch_starts, len(matched)]):
            entry = np.repeat(matched[start:stop], sizes[start:stop])
            posting = np.repeat(offsets[start:stop], sizes[start:stop])
            posting += np.arange(ends[start] - sizes[start], ends[stop - 1])
            pair_keys = self.slot[entry] * len(other.ids) + other.slot[posting]
            pair_keys, pair_idx = np.unique(pair_keys, return_inverse=True)
            dots = np.bincount(pair_idx, self.weight[entry] * other.weight[posting])
            yield entry, posting, pair_idx, pair_keys, dots

    def offer(self, slots: np.ndarray, *matches: np.ndarray) -> None:
        """Buffer candidate matches for the vectors in ``slots``, pruning when the buffer is full.

        ``matches`` holds four arrays: query index, partner id, an arbitrary payload and similarity.
        """
        queries, partners, _, similarity = matches
        is_candidate = (similarity > 0) & (
            similarity * 1e6 + 0.5 >= self._cutoff[queries]
        )
        idx = np.flatnonzero(is_candidate & (partners != self.ids[slots]))
        self._held.append([column[idx] for column in matches])
        self._room -= len(idx)
        if self._room < 0:
            self.best()

    def best(self) -> list:
        """Prune to the top ``k`` matches per query; return one chunk, or none if never offered."""
        if self._held:
            queries, partners, _, similarity = buffered = [
                *map(np.concatenate, zip(*self._held))
            ]
            score = np.floor(similarity * 1e6 + 0.5).astype(np.int64)
            order = np.lexsort((partners, (queries << 20) - score))
            sizes = np.bincount(queries)
            rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            top_idx = order[rank < self.k]
            kth_idx = order[rank == self.k - 1]
            self._cutoff[queries[kth_idx]] = score[kth_idx]
            self._held, self._room = [[column[top_idx] for column in buffered]], len(
                top_idx
            ) + SPARSE_STEP
        return self._held


def _read_blocks(files: pa.ListScalar) -> Iterator[_Block]:
    """Stream blocks one at a time from Parquet files in the shared scratch directory."""
    for uri in files.as_py():
        filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for batch in parquet_file.iter_batches(
                1, columns=["packed"], use_threads=False
            ):
                yield _Block(batch["packed"][0])


def top_of_block(task: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` neighbours in ``band`` for each vector of the ``packed`` block."""
    search = _BlockSearch(_Block(task["packed"][0]), k)
    for other in _read_blocks(task["band"][0]):
        for _, _, pair_idx, pair_keys, dots in search.products(other):
            slots, partner_slots = np.divmod(pair_keys, len(other.ids))
            search.offer(
                slots, slots, other.ids[partner_slots], np.bincount(pair_idx), dots
            )
    results = [(search.ids[slots], *match) for slots, *match in search.best()]
    return _build_table(results, id=int, partner=int, n_shared=int, similarity=float)


def answer_block(task: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` postings in ``band`` for each query (a ``packed`` entry of weight 0)."""
    search = _BlockSearch(_Block(task["packed"][0]), k)
    for other in _read_blocks(task["band"][0]):
        for entry, posting, pair_idx, _, dots in search.products(other):
            query_idx = np.flatnonzero(search.weight[entry] == 0)
            entry, posting = entry[query_idx], posting[query_idx]
            partners = other.ids[other.slot[posting]]
            values = other.value[posting]
            search.offer(
                search.slot[entry], entry, partners, values, dots[pair_idx[query_idx]]
            )
    ids = search.ids[search.slot]
    features = search.features[search.feature_no]
    results = [(ids[entry], features[entry], *match) for entry, *match in search.best()]
    return _build_table(
        results, id=int, feature=int, partner=int, value=float, similarity=float
    )


def top_k_neighbours_in_block(block: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` neighbours of each vector, given rows of ``id, feature[], weight[]``."""
    ids, vector_idx = np.unique(block["id"].to_numpy(), return_inverse=True)
    rows = vector_idx[_parent_indices(block["feature"])]
    weights = _flatten_lists(block["weight"])
    _, feature_idx = np.unique(_flatten_lists(block["feature"]), return_inverse=True)
    is_shared = np.bincount(feature_idx) > 1
    column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[feature_idx]
    cosines = np.zeros((len(ids), len(ids)))
    for start in range(0, column.max() + 1, DENSE_STEP):
        in_batch = (column >= start) & (column < start + DENSE_STEP)
        dense = np.zeros((len(ids), column[in_batch].max() + 1 - start))
        dense[rows[in_batch], column[in_batch] - start] = weights[in_batch]
        cosines += dense @ dense.T
    np.fill_diagonal(cosines, 0)
    neighbours = _build_table(
        [_top_k_per_row(ids, ids, cosines, k)], id=int, partner=int, similarity=float
    )
    return neighbours.filter(pc.field("similarity") > 0)


def top_k_unseen_movies(users: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` movies by dot product, excluding those in ``seen``."""
    movies, results = movies.sort_by("movie_id"), []
    movie_ids = movies["movie_id"].to_numpy()
    movie_factors = _flatten_lists(movies["factors"])
    for start in range(0, len(users) if len(movies) else 0, DENSE_STEP):
        batch = users.slice(start, DENSE_STEP)
        user_factors = _flatten_lists(batch["factors"]).reshape(len(batch), -1)
        scores = user_factors @ movie_factors.reshape(len(movies), -1).T
        scores[
            _parent_indices(batch["seen"]),
            np.searchsorted(movie_ids, _flatten_lists(batch["seen"])),
        ] = -np.inf
        results.append(
            _top_k_per_row(batch["user_id"].to_numpy(), movie_ids, scores, k)
        )
    return _build_table(results, user_id=int, movie_id=int, score=float).filter(
        pc.field("score") > -np.inf
    )


def fit_block(
    ratings: pa.Table, fixed_factors: pa.Table, regularisation: float
) -> pa.Table:
    """Fit non-negative factors to the ratings of each ``id``, holding the ``other`` side fixed."""
    ratings = ratings.append_column(
        "at", pc.index_in(ratings["other"], fixed_factors["other"])
    )
    ratings = ratings.select(["id", "at", "rating"]).drop_null().sort_by("id")
    ids, factor_idx, observed = (column.to_numpy() for column in ratings.columns)
    ids, starts, counts = np.unique(ids, return_index=True, return_counts=True)
    factors = _flatten_lists(fixed_factors["factors"])
    fitted = []
    _, batch_starts = np.unique(starts // SPARSE_STEP, return_index=True)
    for start, stop in itertools.pairwise([*batch_starts, len(ids)]):
        batch = slice(starts[start], starts[start] + counts[start:stop].sum())
        terms = [
            *factors.reshape(len(fixed_factors), -1)[factor_idx[batch]].T.copy(),
            observed[batch],
        ]
        offsets = starts[start:stop] - starts[start]
        systems = np.array(
            [[np.add.reduceat(a * b, offsets) for b in terms] for a in terms[:-1]]
        )
        fitted += list(
            _solve_by_principal_pivoting(
                systems.transpose(2, 0, 1), counts[start:stop] * regularisation
            )
        )
    fitted = pa.array(fitted, pa.list_(pa.float64()))
    return pa.table({"id": ids, "num_ratings": counts, "factors": fitted})


def solve_non_negative(systems: pa.Array, ridge_penalties: pa.Array) -> pa.Array:
    """For each ``[A | b]``, find the ``x >= 0`` that minimises ``x'(A + ridge I)x / 2 - b'x``."""
    rank = len(systems[0])
    stacked = _flatten_lists(pc.list_flatten(systems)).reshape(-1, rank, rank + 1)
    return pa.array(
        list(_solve_by_principal_pivoting(stacked, ridge_penalties.to_numpy()))
    )


def _solve_by_principal_pivoting(
    systems: np.ndarray, ridge_penalties: np.ndarray
) -> np.ndarray:
    """Solve by principal pivoting: pick a free set, solve, and exchange infeasible variables.

    Exchanging all at once is fast but can cycle; exchanging only the first always terminates
    (Murty, 1974).
    """
    rank = systems.shape[1]
    a, b = np.split(systems, [rank], axis=2)
    a = a + np.multiply.outer(ridge_penalties, np.eye(rank))
    free = np.ones(b.shape, bool)
    for iteration in itertools.count():
        x = np.linalg.solve(np.where(free & free.mT, a, np.eye(rank)), b * free)
        infeasible = np.where(free, x < 0, a @ x - b < -1e-12 * np.abs(b))
        if not infeasible.any():
            return x[:, :, 0]
        free ^= (
            infeasible
            if iteration < rank
            else infeasible & (infeasible.cumsum(axis=1) == 1)
        )
