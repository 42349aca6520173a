"""Near-copies of documents by the Jaccard similarity of their word n-grams.

All pairs at or above the threshold are found, whatever their number:

1. Documents with equal n-gram sets form one class, and its smallest key stands
   for all of them.
2. Similar classes are brought together. The n-grams of a set are dealt into more
   buckets than two linked sets can differ in, so linked sets agree on one bucket
   at least. Sets with an equal bucket are joined through the smallest key, and
   what hangs together is a family. N-grams that many documents share do not
   matter: a bucket also holds the document's own ones. Near-copies agree on many
   buckets, but nearly always also on one of their smallest signatures; those are
   linked there and nowhere else.
3. Documents that merely share a passage can meet in a bucket too. Parity sketches,
   about a bit for each n-gram, part them: two sketches never differ in more bits
   than the sets do in n-grams, so no linked pair is parted.
4. Families are cut into groups of bounded size. A query is checked against a
   group's token union first (how many of its n-grams any member has); only where
   that bound reaches the threshold is the group opened and its members compared.
   Pairs of groups are spread over tasks, so no family lands in one task.
5. Links between classes are joined to components.

Words are runs of characters other than ASCII white space, A-Z in lower case. A
text with fewer words than an n-gram has its whole sequence as one; NULL and
empty texts have none and are linked with nothing. Repeated rows of one key count
as copies or near-copies of each other like any other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm.graph import components
from paidtrail.llm.repeats import _by_bucket, _joined, _packed
from paidtrail.llm.words import Words, blocks, chain, read_texts, scramble, slices, text_bytes
from paidtrail.operators.skew import salted_join
from paidtrail.session import checkpoint_dir

#: Smallest signatures by which documents know that they are linked elsewhere.
LEADS = 3
#: N-grams that the texts of one group hold together; a longer text forms a group of its own.
GROUP_NGRAMS = 200_000
#: N-grams that the sketches of one group stand for.
GROUP_SKETCHED = 20_000_000
#: Rows (of some 50 bytes) up to which the list of texts to compare is sent to every task.
BROADCAST_ROWS = 500_000


def ngram_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of a block of texts, ordered by text and hash, and how many each text has."""
    words = Words(texts, fold_case=True)
    at, hashes = words.windows(size)
    owner = words.text_of[at]
    for short in range(1, size):
        few = words.first[:-1][words.counts == short]
        if len(few):
            owner = np.concatenate([owner, words.text_of[few]])
            hashes = np.concatenate([hashes, chain(words.hash, short)[few]])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    end = np.cumsum(counts)
    return total[end] - total[end - counts]


def set_keys(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that identify each set."""
    return _sums(scramble(hashes), counts), _sums(scramble(hashes ^ np.uint64(0x5851F42D4C957F2D)), counts)


_DESCRIBED = "doc bigint, n bigint, one bigint, two bigint, band int, smaller binary, larger binary"


def _describe(size: int, percent: int):
    """The size, keys and sketches of each document's set."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = text_bytes(batch.column(1))
            for low, high in blocks(texts):
                hashes, counts = ngram_sets(texts[low:high], size)
                one, two = set_keys(hashes, counts)
                band, smaller, larger = Scheme(percent, max(1, int(counts.max()))).sketches(hashes, counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(counts, pa.int64()), pa.array(one.view(np.int64)),
                     pa.array(two.view(np.int64)), pa.array(band, pa.int32()), pa.array(smaller, pa.binary()),
                     pa.array(larger, pa.binary())], names=["doc", "n", "one", "two", "band", "smaller", "larger"])
    return describe


class Scheme:
    """Into how many buckets sets are dealt, by their size, at a threshold in percent.

    Sizes are cut into bands so wide that two linked sets lie in one band or in
    neighbouring ones. For band i, linked sets whose smaller one lies in it
    differ in at most ``buckets[i] - spare[i] - 1`` elements.
    """

    def __init__(self, percent: int, largest: int):
        self.start, self.buckets, self.spare = [1], [], []
        while self.start[-1] <= largest:
            end = self.start[-1] * 100 // percent + 1
            small = end - 1
            differ = (small + small * 100 // percent) * (100 - percent) // (100 + percent)
            spare = 1 + differ // 8
            self.start.append(end)
            self.buckets.append(differ + 1 + spare)
            self.spare.append(spare)

    def signatures(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(signature, set) pairs of which linked sets share one at least."""
        band = np.searchsorted(self.start, counts, side="right") - 1
        owner = np.repeat(np.arange(len(counts)), counts)
        place, value = scramble(hashes ^ np.uint64(0x14057B7EF767814F)), scramble(hashes)
        signatures, owners = [], []
        for back in (0, 1):  # as the smaller and as the larger one of a pair
            own = band - back
            valid = (own >= 0) & (counts > 0)
            number = np.where(valid, np.array(self.buckets)[np.maximum(own, 0)], 0)
            offset = np.cumsum(number) - number
            use = valid[owner]
            slot = offset[owner[use]] + (place[use] % number[owner[use]].astype(np.uint64)).astype(np.int64)
            sums, filled = np.zeros(number.sum(), np.uint64), np.zeros(number.sum(), bool)
            np.add.at(sums, slot, value[use])
            filled[slot] = True
            of = np.repeat(np.arange(len(counts)), number)
            # Linked sets agree on more buckets than are spare. A set with few empty
            # buckets agrees on a filled one; one with more must show the empty ones.
            empty = np.bincount(of[~filled], minlength=len(counts))
            show = filled | (empty > np.array(self.spare)[np.maximum(own, 0)])[of]
            name = (own[of] << 32) + np.arange(len(of)) - offset[of]
            signatures.append(scramble(sums + scramble(name.astype(np.uint64) + np.uint64(1)))[show])
            owners.append(of[show])
        return np.concatenate(signatures), np.concatenate(owners)

    def sketches(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[bytes], list[bytes]]:
        """The band of each set, and its parity sketch as the smaller and as the larger one of a pair.

        A bit tells whether an odd number of n-grams fall on it. The sketches of
        one band are equally long; the larger one of a pair may lie a band higher.
        """
        band = np.searchsorted(self.start, counts, side="right") - 1
        owner, place = np.repeat(np.arange(len(counts)), counts), scramble(hashes ^ np.uint64(0x2545F4914F6CDD1D))
        sketches = []
        for own in (band, band - 1):
            length = np.where(own >= 0, -(-np.array(self.start)[np.maximum(own, 0)] // 64) * 64, 0)
            end, use = np.cumsum(length), (own >= 0)[owner]
            at = owner[use]
            slot = (end - length)[at] + (place[use] % length[at].astype(np.uint64)).astype(np.int64)
            packed = np.packbits((np.bincount(slot, minlength=length.sum()) & 1).astype(bool)).tobytes()
            sketches.append([packed[a:b] for a, b in zip(((end - length) // 8).tolist(), (end // 8).tolist())])
        return band, *sketches


def _sign(size: int, percent: int, buckets: int):
    """Per batch and bucket: signatures, each with its smallest document, and links of the others to that one.

    ``others`` holds the smallest signatures of that document, or for links (whose
    signature is 0) the other document.
    """
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, ids, seen = text_bytes(batch.column(1)), batch.column(0).to_numpy(), set()
            signatures, docs, leads = [], [], []
            for low, high in blocks(texts):
                hashes, counts = ngram_sets(texts[low:high], size)
                new = np.zeros(len(counts), bool)
                for i, key in enumerate(zip(*(k.tolist() for k in set_keys(hashes, counts)))):
                    new[i] = key not in seen  # equal sets are known to be linked
                    seen.add(key)
                hashes, counts = hashes[np.repeat(new, counts)], np.where(new, counts, 0)
                signature, owner = Scheme(percent, max(1, int(counts.max()))).signatures(hashes, counts)
                signatures.append(signature)
                docs.append(ids[low + owner])
                leads.append(_leads(signature, owner))
            signature, doc = _joined(signatures, np.uint64), _joined(docs, np.int64)
            lead = np.concatenate([np.zeros((0, LEADS), np.uint64), *leads])
            first, other = _stars(signature, doc)
            yield _packed("bucket", (signature[first] % np.uint64(buckets)).astype(np.uint16),
                          signatures=signature[first], docs=doc[first], others=lead[first])
            least, more = other
            yield _packed("bucket", (more % buckets).astype(np.uint16),
                          signatures=np.zeros(len(more), np.uint64), docs=least,
                          others=np.repeat(more.astype(np.uint64), LEADS).reshape(-1, LEADS))
    return sign


def _leads(signature: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each entry, the ``LEADS`` smallest signatures of its document; missing ones are the largest number."""
    order = np.lexsort((signature, owner))
    count = np.bincount(owner)
    place = np.arange(len(order)) - np.repeat(np.cumsum(count) - count, count)
    least = np.full((len(count), LEADS), np.iinfo(np.uint64).max, np.uint64)
    use = place < LEADS
    least[owner[order[use]], place[use]] = signature[order[use]]
    return least[owner]


def _stars(signature: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """The entry with the smallest document of each signature, and distinct links from it to the others."""
    order = np.lexsort((doc, signature))
    new = np.ones(len(order), bool)
    new[1:] = signature[order[1:]] != signature[order[:-1]]
    first = order[new]
    least, more = doc[first][np.cumsum(new)[~new] - 1], doc[order[~new]]
    links = np.unique(np.stack([least, more], axis=1)[least != more], axis=0)
    return np.sort(first), (links[:, 0], links[:, 1])


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from the smallest member of each component of a graph to its others, so at most one a member."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (root[one] != root[two]).any():
        low, joined = np.minimum(root[one], root[two]), root.copy()
        np.minimum.at(joined, root[one], low)
        np.minimum.at(joined, root[two], low)
        while (joined[joined] != joined).any():
            joined = joined[joined]
        root = joined
    others = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[root[others]], nodes[others]


def _unled(signature: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """The entries that are needed to join the documents of each signature.

    Documents that share a smaller signature are joined by that one. Where leads show
    it, one of them stands for all.
    """
    _, group, times = np.unique(signature, return_inverse=True, return_counts=True)
    entry = np.flatnonzero(times[group] > 1)
    at, which = np.nonzero(leads[entry] < signature[entry, None])
    shared = scramble(leads[entry[at], which] + scramble(signature[entry[at]]))
    _, shared = np.unique(shared, return_inverse=True)
    _, joined = spanning_stars(at, len(entry) + shared)
    needed = np.ones(len(entry), bool)
    needed[joined[joined < len(entry)]] = False
    return entry[needed]


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the documents which share signatures of a bucket."""
    kinds = {"signatures": np.uint64, "docs": np.int64, "others": np.uint64}
    for _, (signature, doc, other) in _by_bucket(batches, kinds):
        other, known = other.reshape(-1, LEADS), signature == 0
        use = np.flatnonzero(~known)
        use = use[_unled(signature[use], other[use])]
        _, (least, more) = _stars(signature[use], doc[use])
        a, b = spanning_stars(np.concatenate([least, doc[known]]), np.concatenate([more, other[known, 0].view(np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


class TokenGroup:
    """The n-gram sets of some documents, by n-gram."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, self.start, self.members = np.unique(tokens[order], return_index=True, return_counts=True)

    def overlaps(self, query: np.ndarray, percent: int, inside: bool) -> np.ndarray:
        """Shared n-grams with each member; all 0 if the union shows that none can reach the threshold.

        ``inside``: the query is a member itself, so n-grams that it alone has do not count.
        """
        at = np.minimum(np.searchsorted(self.union, query), len(self.union) - 1)
        at = at[(self.union[at] == query) & (self.members[at] > inside)]
        if 100 * len(at) < percent * len(query):
            return np.zeros(len(self.sizes), np.int64)
        count = self.members[at]
        place = np.repeat(self.start[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(self.owner[place], minlength=len(self.sizes))


#: The linked members for a query, given by their numbers in a group.
Linked = Callable[[int], np.ndarray]


def _spanning(ids: np.ndarray, queries: np.ndarray, linked: Linked) -> list[tuple[int, int]]:
    """Links that join all documents connected through the queries' links."""
    root = np.arange(len(ids))
    for q in queries:
        roots = np.unique(root[np.append(linked(q), q)])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return [(int(ids[root[i]]), int(ids[i])) for i in np.flatnonzero(root != np.arange(len(ids)))]


def _members(left: np.ndarray) -> np.ndarray:
    """The documents that queries are compared with: the other group, or the only one."""
    return np.arange(len(left)) if left.all() else np.flatnonzero(~left)


def group_links(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all documents connected at the threshold.

    ``left`` marks the queries of a pair of groups; if all are marked, a group is compared with itself.
    """
    if len(ids) < 2 or not left.any():
        return []
    members = _members(left)
    group = TokenGroup([sets[i] for i in members])

    def linked(q: int) -> np.ndarray:
        shared = group.overlaps(sets[q], percent, bool(left.all()))
        return members[(shared > 0) & (100 * shared >= percent * (len(sets[q]) + group.sizes - shared))]
    return _spanning(ids, np.flatnonzero(left), linked)


def sketch_links(ids: np.ndarray, sketched: list[tuple[int, bytes]], left: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Like ``group_links``, for all documents whose sizes and sketches allow a link."""
    if len(ids) < 2 or not left.any():
        return []
    members = _members(left)
    sizes = np.array([n for n, _ in sketched])
    bits = np.frombuffer(b"".join(s for _, s in sketched), np.uint64).reshape(len(ids), -1)
    others, other_sizes = bits[members], sizes[members]

    def linked(q: int) -> np.ndarray:
        differ = np.bitwise_count(others ^ bits[q]).sum(axis=1, dtype=np.int64)
        return members[(100 + percent) * differ <= (100 - percent) * (other_sizes + sizes[q])]
    return _spanning(ids, np.flatnonzero(left), linked)


def _text_sets(size: int):
    def read(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        texts = text_bytes(batch.column("text"))
        for low, high in blocks(texts):
            hashes, counts = ngram_sets(texts[low:high], size)
            yield from np.split(hashes, np.cumsum(counts)[:-1])
    return read


def _sketches(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    return zip(batch.column("n").to_pylist(), batch.column("sketch").to_pylist())


def _compare(read: Callable, links_of: Callable, percent: int):
    """Compare the groups of each (family, band, i, j); the rows of one stand together."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, left = None, [], [], []

        def close() -> list[tuple[int, int]]:
            return links_of(np.array(ids), sets, np.array(left, bool), percent) if ids else []

        for batch in batches:
            links = []
            keys = zip(*(batch.column(c).to_pylist() for c in _PAIR))
            for own_key, doc, own, item in zip(keys, batch.column("doc").to_pylist(), batch.column("own").to_pylist(), read(batch)):
                if own_key != key:
                    links += close()
                    key, ids, sets, left = own_key, [], [], []
                ids.append(doc)
                sets.append(item)
                left.append(own == key[2])
            yield _pairs(links)
        yield _pairs(close())
    return compare


_PAIR = ("family", "band", "i", "j")


def _group_pairs(members: DataFrame, most: int) -> DataFrame:
    """Deal each family and band into groups of about ``most`` n-grams; a row for each pair of groups that a member is in."""
    groups = members.groupBy("family", "band").agg(F.ceil(F.sum("n") / most).cast("int").alias("groups"))
    return (members.join(groups, ["family", "band"])
            .withColumn("own", F.pmod(F.xxhash64("doc"), F.col("groups")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
            .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("groups", "other"))


def _with_roots(found: DataFrame) -> DataFrame:
    """(doc, family) of everything in a component, its root included."""
    return found.union(found.select("root", "root").distinct()).toDF("doc", "family")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key (bigint), ``n_shingles`` and ``component_id``.

    The component is the smallest key reachable over links, the document's own
    included; two documents are linked if 100 times their common n-grams reach
    ``percent`` times those that either has. Rows without a key are left out.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 15)
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text")).filter("doc is not null")
    described = texts.mapInArrow(_describe(size, percent), _DESCRIBED).checkpoint()
    filled = described.filter("n > 0")
    classes = filled.groupBy("one", "two").agg(F.min("doc").alias("class"), F.first("n").alias("n"))
    # One set may belong to a large share of all documents, so that join is salted.
    classed = salted_join(filled.select("doc", "one", "two"), classes.drop("n"), ["one", "two"], ["doc"]).select("doc", "class").distinct()

    near = (texts.mapInArrow(_sign(size, percent, buckets), "bucket int, signatures binary, docs binary, others binary")
            .repartitionById(buckets, "bucket").mapInArrow(_meet, "a bigint, b bigint").distinct())
    near = (near.join(classed.toDF("a", "x"), "a").join(classed.toDF("b", "y"), "b")
            .select("x", "y").filter("x <> y").distinct())
    as_smaller = F.struct("band", F.col("smaller").alias("sketch"))
    as_larger = F.struct((F.col("band") - 1).alias("band"), F.col("larger").alias("sketch"))
    sketched = (_with_roots(components(near)).join(filled, "doc")
                .select("doc", "family", "n", F.inline(F.array(as_smaller, as_larger))).filter("band >= 0"))
    near = (_group_pairs(sketched, GROUP_SKETCHED).repartition(buckets, *_PAIR).sortWithinPartitions(*_PAIR)
            .mapInArrow(_compare(_sketches, sketch_links, percent), "a bigint, b bigint"))
    families = _with_roots(components(near)).join(classes.select(F.col("class").alias("doc"), "n"), "doc")
    members = _group_pairs(families.withColumn("band", F.lit(0)), GROUP_NGRAMS).drop("n").checkpoint()
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    links = (texts.join(members, "doc").repartition(buckets, *_PAIR).sortWithinPartitions(*_PAIR)
             .mapInArrow(_compare(_text_sets(size), group_links, percent), "a bigint, b bigint"))
    joined = components(links).toDF("class", "root")
    component = classed.join(joined, "class", "left").select("doc", F.coalesce("root", "class").alias("component"))
    return (described.join(component.groupBy("doc").agg(F.min("component").alias("component")), "doc", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest key of each component; rows without a key stay."""
    copies = near_copies(docs, size, percent, key, text).filter(F.col("component_id") < F.col(key)).select(key).distinct()
    return docs.join(copies, key, "left_anti")


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document, linked at nine tenths of the three-word shingles."""
    return near_copies(read_texts(spark, folder), size=3, percent=90)
