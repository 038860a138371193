"""The main text of web pages: what is left when the text that a host repeats from page to page is removed.

Pages are parsed where they are read, and only their candidate blocks are shuffled to their host. There the token
streams of the distinct pages are concatenated, and a suffix array brings equal passages together. That tells for
every token on how many pages it is covered by a long repeat.

A large host is dealt into shards by a hash of the page, so that no task holds more than a shard. Each shard's suffix
array counts its windows of tokens, and these counts are added up over the host by a 64-bit hash of the window. Blocks
are judged by the totals, so the text does not depend on how a host is sharded.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tallyhouse.functions.columns import parse_data_type
from tallyhouse.llm.arrays import (
    slice_batches,
    list_array,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from tallyhouse.llm.documents import prepare_build_side, sanitize_text
from tallyhouse.llm.html_blocks import Block, extract_blocks
from tallyhouse.llm.urls import url_host
from tallyhouse.operators.joins import look_up

SHARD_PAGES, SHARD_BYTES = 500, 32 * 2**20

_BLOCKS_TYPE = "array<struct<text:string,slot:bigint,depth:int,shared_depth:int,in_article:boolean,is_headline:boolean>>"
_COUNTS_SCHEMA = "windows array<bigint>, pages array<bigint>"
_SHARD_KEY = ["host", "shard"]

# Beyond this, counting all of a host's windows is cheaper than telling each of its shards which ones matter.
_MAX_LISTED_WINDOWS = 100_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BoilerplateRule:
    """When repeats of at least ``min_tokens`` tokens make a block boilerplate. A block's two ends are tokens too.

    A block goes if ``covered_share`` of it is covered by passages that ``page_share`` of the pages have. It also
    goes if its slot in the template is that much covered by passages that any two pages have, as rotating adverts
    are. Authors repeat themselves too, so a block that the markup puts inside an article goes only if
    ``article_page_share`` of the pages, and at least ``min_article_pages``, have it, and only if most of
    the article stays.

    Near copies repeat their story just as a template repeats its frame. A page is taken for one, and loses nothing to
    repeats, if these would leave it no headline and less than ``own_share`` of its tokens.
    """

    min_tokens: int = 6
    covered_share: float = 0.7
    page_share: float = 0.5
    article_page_share: float = 0.7
    min_article_pages: int = 5
    own_share: float = 0.15


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes, sorted by their first ``depth`` tokens, and which of them open a new prefix.

    Each pass of prefix doubling sorts by the ranks of two overlapping halves. Tokens must be below ``len(tokens)``.
    """
    ranks, known = tokens.astype(np.int64), 1
    while True:
        step = min(known, depth - known)
        keys = ranks * (len(tokens) + 1)
        keys[: max(len(tokens) - step, 0)] += ranks[step:] + 1
        suffixes = np.argsort(keys)
        opens_prefix = np.diff(keys[suffixes], prepend=-1) > 0
        if (known := known + step) == depth:
            return suffixes, opens_prefix
        ranks[suffixes] = np.cumsum(opens_prefix) - 1


def _count_pages_per_window(
    tokens: np.ndarray, page_offsets: np.ndarray, length: int, is_counted: np.ndarray
) -> np.ndarray:
    """For each token, how many of the counted pages have the ``length`` tokens that start there."""
    suffixes, opens_prefix = build_suffix_array(tokens, length)
    prefix = np.cumsum(opens_prefix) - 1
    page = segment_ids(page_offsets)[suffixes]
    n_pages = len(page_offsets) - 1
    fits_page = suffixes + length <= page_offsets[page + 1]
    occurrences = np.sort((prefix * n_pages + page)[fits_page & is_counted[page]])
    pages_of_prefix = np.bincount(
        occurrences[np.diff(occurrences, prepend=-1) > 0] // n_pages,
        minlength=len(tokens),
    )
    starting = np.zeros(len(tokens), np.int64)
    starting[suffixes] = pages_of_prefix[prefix] * fits_page
    return starting


def _max_covering_count(starting: np.ndarray, length: int) -> np.ndarray:
    """For each token, the greatest count among the windows that it lies in."""
    covering = starting.copy()
    for back in range(1, length):
        np.maximum(covering[back:], starting[:-back], out=covering[back:])
    return covering


def count_pages_sharing_passage(
    tokens: np.ndarray, page_offsets: np.ndarray, min_tokens: int
) -> np.ndarray:
    """For each token, the most pages that share a passage of at least ``min_tokens`` tokens around it.

    Any longer repeat is a chain of repeats of exactly that length, so the suffixes need no deeper order.
    """
    every_page = np.ones(len(page_offsets) - 1, bool)
    return _max_covering_count(
        _count_pages_per_window(tokens, page_offsets, min_tokens, every_page),
        min_tokens,
    )


class _Shard:
    """The distinct ones among some pages of a host, as one stream of tokens. Another shard counts the ``copies``."""

    def __init__(
        self,
        pages: Sequence[tuple[Block, ...]],
        rule: BoilerplateRule,
        copies: Sequence[tuple[Block, ...]] = (),
    ):
        is_counted = dict.fromkeys(filter(None, pages), True) | dict.fromkeys(
            filter(None, copies), False
        )
        self._pages = pages
        self._rule = rule
        self._distinct = list(is_counted)
        self._blocks = list(chain.from_iterable(self._distinct))
        self._lengths = np.array(
            [len(block.text.split()) + 2 for block in self._blocks], np.int64
        )
        self._offsets, self._first_blocks = lengths_to_offsets(
            self._lengths
        ), lengths_to_offsets(list(map(len, self._distinct)))
        self._page_offsets = self._offsets[self._first_blocks]
        self.is_counted = np.array(list(is_counted.values()), bool)
        self.in_article = np.array([block.in_article for block in self._blocks], bool)
        slots = np.array([block.slot for block in self._blocks], np.int64)
        self.slots, self._slot = np.unique(slots, return_inverse=True)

    @cached_property
    def _numbered(self) -> tuple[np.ndarray, list]:
        """The number of each token, and the token of each number."""
        numbering = defaultdict(count().__next__)
        tokens = chain.from_iterable(
            (block.slot, *block.text.split(), None) for block in self._blocks
        )
        return np.fromiter(map(numbering.__getitem__, tokens), np.int64), list(
            numbering
        )

    def _windows(
        self, is_wanted: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows that fit their page start, and their hashes, which are the same in every shard."""
        (tokens, vocabulary), length = self._numbered, self._rule.min_tokens
        page_ends = np.repeat(self._page_offsets[1:], np.diff(self._page_offsets))
        starts = np.flatnonzero(
            (np.arange(len(tokens)) + length <= page_ends) & is_wanted
        )
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(repr(token).encode()) for token in vocabulary],
            np.uint64,
        )[tokens]
        windows = np.zeros(len(starts), np.uint64)
        for step in range(length):
            windows = (
                windows ^ (windows >> np.uint64(29))
            ) * _HASH_MULTIPLIER + hashes[starts + step]
        return starts, windows.view(np.int64)

    def own_counts(self) -> np.ndarray:
        """For each token, how many pages that are counted here have the window that starts there."""
        return _count_pages_per_window(
            self._numbered[0],
            self._page_offsets,
            self._rule.min_tokens,
            self.is_counted,
        )

    def hashed_counts(self, min_pages: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the distinct windows that ``min_pages`` counted pages have, and their numbers of pages."""
        counts = self.own_counts()
        starts, windows = self._windows(counts >= min_pages)
        windows, first = np.unique(windows, return_index=True)
        return windows, counts[starts[first]]

    def host_counts(self, repeats: pa.ListScalar) -> np.ndarray:
        """Like :meth:`own_counts`, from lists of ``windows`` and their ``pages``; zero for a window not in them."""
        counts = np.zeros(self._offsets[-1], np.int64)
        if repeats.is_valid:
            known, pages = (
                lists.flatten().to_numpy() for lists in repeats.values.flatten()
            )
            (starts, windows), order = self._windows(), np.argsort(known)
            nearest = order[
                np.searchsorted(known[order], windows).clip(max=len(known) - 1)
            ]
            counts[starts] = pages[nearest] * (known[nearest] == windows)
        return counts

    def slot_totals(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of the ``slots``, its tokens on the counted pages, and how many of them any two pages share."""
        repeats = segment_sums(
            _max_covering_count(counts, self._rule.min_tokens) >= 2, self._offsets
        )
        is_counted = self.is_counted[segment_ids(self._first_blocks)]
        return tuple(
            np.bincount(self._slot, own * is_counted).astype(np.int64)
            for own in (self._lengths, repeats)
        )

    def texts(
        self,
        counts: np.ndarray,
        n_pages: int,
        template_slots: Sequence[int],
        article_slot: int,
    ) -> list[str]:
        """The main text of every page, given what holds for the ``n_pages`` distinct pages of the whole host."""
        rule = self._rule
        repeating = _max_covering_count(counts, self._rule.min_tokens)
        slot = self.slots[self._slot]

        def is_on(pages: float) -> np.ndarray:
            return (
                segment_sums(repeating >= pages, self._offsets)
                >= rule.covered_share * self._lengths
            )

        def of_page(is_counted: np.ndarray | bool) -> np.ndarray:
            """For each block, the tokens of the counted blocks on its page."""
            return segment_sums(self._lengths * is_counted, self._first_blocks)[
                segment_ids(self._first_blocks)
            ]

        in_template = np.isin(slot, template_slots) | is_on(
            max(2, rule.page_share * n_pages)
        )
        is_everywhere = is_on(
            max(rule.min_article_pages, rule.article_page_share * n_pages)
        )
        is_kept = ~np.where(
            self.in_article | (slot == article_slot), is_everywhere, in_template
        )
        text_of_page = {}
        is_kept |= self.in_article & (
            2 * of_page(self.in_article & is_kept) < of_page(self.in_article)
        )
        has_headline = (
            of_page(is_kept & [block.is_headline for block in self._blocks]) > 0
        )
        is_kept |= ~has_headline & (of_page(is_kept) < rule.own_share * of_page(True))
        for blocks, (start, end) in zip(
            self._distinct, pairwise(self._first_blocks), strict=True
        ):
            kept = compress(
                blocks, _narrow_to_headline_container(blocks, is_kept[start:end])
            )
            text_of_page[blocks] = " ".join(block.text for block in kept)
        return [text_of_page[blocks] if blocks else "" for blocks in self._pages]


def _narrow_to_headline_container(
    blocks: Sequence[Block], is_kept: np.ndarray
) -> np.ndarray:
    """Narrow an unmarked page down to the smallest element around its headline that has a fair part of its text.

    That leaves out comments and teasers, which are as unique as the article. Blocks elsewhere stay if their slot
    also occurs within that element.
    """
    headline = next(
        (at for at, block in enumerate(blocks) if block.is_headline and is_kept[at]),
        None,
    )
    if headline is None or blocks[headline].in_article:
        return is_kept
    text_before = lengths_to_offsets(
        is_kept * [0 if block.is_headline else len(block.text) for block in blocks]
    )
    start, end = headline, headline + 1
    for depth in range(blocks[headline].depth, -1, -1):
        while start > 0 and blocks[start].shared_depth >= depth:
            start -= 1
        while end < len(blocks) and blocks[end].shared_depth >= depth:
            end += 1
        if 4 * (text_before[end] - text_before[start]) >= text_before[-1]:
            break
    slots = {block.slot for block in blocks[start:end]}
    return is_kept & [block.slot in slots for block in blocks]


def extract_host_texts(
    pages: Sequence[tuple[Block, ...]], rule: BoilerplateRule = BoilerplateRule()
) -> list[str]:
    """The main text of each of some pages of one host. Pages with the same blocks count as one."""
    if not any(pages):
        return [""] * len(pages)
    shard = _Shard(pages, rule)
    tokens, repeats = shard.slot_totals(counts := shard.own_counts())
    # The slot with the most text of its own holds the articles, even where these are near copies of each other.
    article_slot = shard.slots[(tokens - repeats).argmax()]
    return shard.texts(
        counts,
        len(shard.is_counted),
        shard.slots[repeats >= rule.covered_share * tokens],
        article_slot,
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Put the ``blocks`` in the place of ``html``."""
    blocks_type = to_arrow_type(parse_data_type(_BLOCKS_TYPE))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            blocks = pa.array(
                [extract_blocks(html) for html in batch["html"].to_pylist()],
                blocks_type,
            )
            yield batch.drop_columns("html").append_column("blocks", blocks)

    return pages.mapInArrow(
        parse, pages.drop("html").schema.add("blocks", parse_data_type(_BLOCKS_TYPE))
    )


def _pages_from_arrow(rows: pa.Table) -> list[tuple[Block, ...]]:
    lists = rows["blocks"].combine_chunks()
    blocks = list(
        map(Block, *(field.to_pylist() for field in lists.flatten().flatten()))
    )
    return [
        tuple(blocks[start:end])
        for start, end in pairwise(lengths_to_offsets(lists.value_lengths().to_numpy()))
    ]


def _shard_from_arrow(rows: pa.Table, facts: pa.Table, rule: BoilerplateRule) -> _Shard:
    pages = _pages_from_arrow(rows)
    is_copy = np.isin(
        rows["page_hash"].to_numpy(), facts["copies"][0].values.to_numpy()
    )
    return _Shard(pages, rule, list(compress(pages, is_copy)))


def _with_non_null_shard_key(rows: DataFrame) -> DataFrame:
    """Declare the shard's key never null, as the null filters of joins would keep them from sharing a shuffle."""
    return rows.withColumns(
        {"host": coalesce("host", lit("")), "shard": coalesce("shard", lit(0))}
    )


def _apply_per_shard(
    shards: DataFrame,
    facts: DataFrame,
    work: Callable[[pa.Table, pa.Table], list],
    ddl: str,
) -> DataFrame:
    """The key of each shard, and the columns that ``work`` makes of its pages and of its one row of ``facts``."""
    result = parse_data_type(f"host string, shard bigint, {ddl}")
    schema = to_arrow_schema(result)

    def apply(rows: pa.Table, own_facts: pa.Table) -> pa.Table:
        columns = work(rows, own_facts)
        return pa.table(
            [
                *(pa.repeat(rows[name][0], len(columns[0])) for name in _SHARD_KEY),
                *columns,
            ],
            schema=schema,
        )

    left, right = (
        side.toDF(*side.columns).groupBy(*_SHARD_KEY) for side in (shards, facts)
    )
    return _with_non_null_shard_key(left.cogroup(right).applyInArrow(apply, result))


def _find_duplicate_pages(shards: DataFrame) -> DataFrame:
    """For every shard, the hashes of its ``copies``: the pages that an earlier shard has too."""

    def distinct(rows: pa.Table) -> pa.Table:
        return rows.group_by([*_SHARD_KEY, "page_hash"], use_threads=False).aggregate(
            []
        )

    # A plain projection would be pushed below the shuffle of the shards, and the pages would be parsed once more.
    pages = _with_non_null_shard_key(
        shards.groupBy(*_SHARD_KEY).applyInArrow(
            distinct, "host string, shard bigint, page_hash bigint"
        )
    )
    is_copy = col("shard") > F.min("shard").over(
        Window.partitionBy("host", "page_hash")
    )
    pages = pages.withColumn("copy", when(is_copy, col("page_hash")))
    return pages.groupBy(*_SHARD_KEY).agg(collect_list("copy").alias("copies"))


def _select_candidate_windows(
    shards: DataFrame, copies: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """For each host where repeats can matter, whether it ``wants_all`` windows counted, or else the ``wanted`` ones.

    If all of a host's blocks are in articles, only windows on ``article_page_share`` of its pages can remove one.
    Any such window reaches that share in at least one shard.
    """

    def propose(rows: pa.Table, facts: pa.Table) -> list:
        shard = _shard_from_arrow(rows, facts, rule)
        if not shard.in_article.all():
            return [[None]]
        return [
            shard.hashed_counts(
                max(1, int(rule.article_page_share * shard.is_counted.sum()))
            )[0]
        ]

    proposed = (
        _apply_per_shard(shards, copies, propose, "window bigint")
        .select("host", "window")
        .distinct()
    )
    wants_all = bool_or(isnull("window")) | (F.count("*") > _MAX_LISTED_WINDOWS)
    hosts = proposed.groupBy("host").agg(wants_all.alias("wants_all"))
    wanted = collect_list(when(~col("wants_all"), col("window"))).alias("wanted")
    return (
        look_up(proposed, hosts, ["host"], "inner")
        .groupBy("host", "wants_all")
        .agg(wanted)
    )


def _find_host_repeats(
    shards: DataFrame, copies: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """For each shard that has any, the ``repeats``: its wanted windows that several of the host's pages have.

    Windows are added up in as many buckets as their host has shards, and travel in one list per shard and bucket.
    """

    def dealt(places: np.ndarray, *columns: np.ndarray) -> list:
        order, (distinct, sizes) = np.argsort(places), np.unique(
            places, return_counts=True
        )
        return [
            distinct,
            *(
                list_array(column[order], lengths_to_offsets(sizes))
                for column in columns
            ),
        ]

    def deal(rows: pa.Table, facts: pa.Table) -> list:
        if not facts["wanted"][0].is_valid:
            return [[], [], []]
        windows, pages = _shard_from_arrow(rows, facts, rule).hashed_counts()
        is_wanted = facts["wants_all"][0].as_py() | np.isin(
            windows, facts["wanted"][0].values.to_numpy()
        )
        return dealt(
            windows[is_wanted] % rows["n_shards"][0].as_py(),
            windows[is_wanted],
            pages[is_wanted],
        )

    def add_up(rows: pa.Table) -> pa.Table:
        windows, pages = (rows[name].combine_chunks() for name in ("windows", "pages"))
        shard, windows = (
            rows["shard"].take(windows.value_parent_indices()).to_numpy(),
            windows.flatten().to_numpy(),
        )
        window = np.unique(windows, return_inverse=True)[1]
        totals = np.bincount(window, pages.flatten().to_numpy()).astype(np.int64)[
            window
        ]
        columns = dealt(*(column[totals >= 2] for column in (shard, windows, totals)))
        return pa.table(
            [pa.repeat(rows["host"][0], len(columns[0])), *columns],
            [*_SHARD_KEY, "windows", "pages"],
        )

    facts = copies.join(_select_candidate_windows(shards, copies, rule), "host", "left")
    buckets = _apply_per_shard(
        shards, facts, deal, f"bucket bigint, {_COUNTS_SCHEMA}"
    ).groupBy("host", "bucket")
    totals = _with_non_null_shard_key(
        buckets.applyInArrow(add_up, f"host string, shard bigint, {_COUNTS_SCHEMA}")
    )
    return totals.groupBy(*_SHARD_KEY).agg(
        collect_list(struct("windows", "pages")).alias("repeats")
    )


def _find_host_slots(
    shards: DataFrame, repeats: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """For each shard with blocks, its host's ``n_pages`` and ``article_slot``, and its own ``template_slots``."""

    def total(rows: pa.Table, facts: pa.Table) -> list:
        shard = _shard_from_arrow(rows, facts, rule)
        pages_once = shard.is_counted.sum() * (np.arange(len(shard.slots)) == 0)
        return [
            shard.slots,
            *shard.slot_totals(shard.host_counts(facts["repeats"][0])),
            pages_once,
        ]

    slots = _apply_per_shard(
        shards,
        repeats,
        total,
        "slot bigint, tokens bigint, repeated bigint, pages bigint",
    )
    # Both uses need every column of this aggregate, so they share its shuffle and the shards are counted once.
    totals = (F.sum(name).alias(name) for name in ("tokens", "repeated"))
    shares = struct("shard", "pages")
    slots = slots.groupBy("host", "slot").agg(
        *totals, collect_list(shares).alias("shares")
    )
    slots = slots.select("host", "slot", "tokens", "repeated", inline("shares"))
    hosts = slots.groupBy("host").agg(
        F.sum("pages").alias("n_pages"),
        min_by("slot", struct(col("repeated") - col("tokens"), "slot")).alias(
            "article_slot"
        ),
    )
    template_slot = when(
        col("repeated") >= rule.covered_share * col("tokens"), col("slot")
    )
    return look_up(
        slots.groupBy(*_SHARD_KEY).agg(
            collect_list(template_slot).alias("template_slots")
        ),
        hosts,
        ["host"],
    )


def _extract_large_host_texts(pages: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """The pages are parsed and shuffled once, and every pass over the shards reads that shuffle."""

    def clean(rows: pa.Table, facts: pa.Table) -> list:
        shard = _shard_from_arrow(rows, facts, rule)
        texts = [""] * len(rows)
        if len(shard.slots):
            of_host = (
                facts[name][0].as_py()
                for name in ("n_pages", "template_slots", "article_slot")
            )
            texts = shard.texts(shard.host_counts(facts["repeats"][0]), *of_host)
        return [rows["page_id"], rows["url"], texts]

    pages = pages.withColumn(
        "shard", pmod(xxhash64("page_id", "url", "html"), col("n_shards"))
    )
    shards = (
        _parse_pages(pages)
        .withColumn("page_hash", xxhash64("blocks"))
        .repartition(*_SHARD_KEY)
    )
    copies = _find_duplicate_pages(shards)
    repeats = copies.join(
        _find_host_repeats(shards, copies, rule).hint("merge"), _SHARD_KEY, "left"
    )
    facts = repeats.join(
        _find_host_slots(shards, repeats, rule).hint("merge"), _SHARD_KEY, "left"
    )
    return _apply_per_shard(
        shards, facts, clean, "page_id bigint, url string, text string"
    ).drop(*_SHARD_KEY)


def _extract_small_host_texts(pages: DataFrame, rule: BoilerplateRule) -> DataFrame:
    def clean(rows: pa.Table) -> pa.Table:
        texts = pa.array(extract_host_texts(_pages_from_arrow(rows), rule), pa.string())
        return rows.select(["page_id", "url"]).append_column("text", texts)

    return (
        _parse_pages(pages)
        .groupBy("host")
        .applyInArrow(clean, "page_id bigint, url string, text string")
    )


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_pages: int = SHARD_PAGES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The ``page_id``, ``url`` and main ``text`` of every row, from its whole ``html``.

    The text is the kept blocks in page order, joined by one space; it is empty for a null or empty page. Pages
    whose URL is null or has no host form one host. Repeated rows are all returned, and do not make each other
    boilerplate. A page that is alone on its host loses only what its markup gives away. Of slots with equally much text
    of their own, the one with the least hash holds the articles. Other columns are ignored, and an empty table gives an
    empty result.
    """
    pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        url_host("url").alias("host"),
        sanitize_text("html").alias("html"),
    )
    n_shards = ceil(
        greatest(F.count("*") / shard_pages, F.sum(octet_length("html")) / shard_bytes)
    )
    large_hosts = (
        pages.groupBy("host").agg(n_shards.alias("n_shards")).where("n_shards > 1")
    )
    large_hosts = prepare_build_side(large_hosts, 8 + octet_length("host"))
    small = _extract_small_host_texts(
        pages.join(large_hosts, "host", "left_anti"), rule
    )
    return small.unionByName(
        _extract_large_host_texts(pages.join(large_hosts, "host"), rule)
    )
