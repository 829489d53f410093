"""Score documents with a hierarchical Pitman-Yor bigram model (Teh 2006) trained on the corpus itself.

Each context has a Chinese restaurant whose customers are the tokens that follow it. Each of its tables is a
customer in the root restaurant, which is shared by all contexts and has a uniform base distribution over the
vocabulary plus one unknown word. The table count per dish is a sufficient statistic for a seating arrangement.

The Gibbs sampler alternates between two steps, each of which is parallelised:

1. The vocabulary shards resample the root seating, sample its distribution G, and sample an auxiliary variable
   x from Gamma(strength / discount + T) for each restaurant with T tables.
2. Conditioned on those, all bigrams are independent. The cells sample t tables for c customers with probability
   proportional to S(c, t) * (discount * x * G(word)) ** t.

No counts are pruned, and only a few aggregates are collected to the driver. Every step is materialized, and its
random numbers depend only on the seed, sweep and block, so failed tasks can be retried safely.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, octet_length
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructField, StructType

from haulmap.llm.bigram_grid import (
    Cell,
    Grid,
    RoutingTable,
    count_shard,
    gather_from_shards,
    decode_usage_message,
    scatter_to_shards,
    sum_by_group,
)
from haulmap.llm.parcels import (
    MESSAGE_SCHEMA,
    WHOLE,
    Inbox,
    Message,
    messages_to_columns,
    process_messages_by_block,
    pack,
    store,
    unpack,
)
from haulmap.llm.seating import sample_table_counts
from haulmap.llm.texts import sanitize_text
from haulmap.operators.lookup import Salting
from haulmap.runtime.columns import Columns, table_to_columns
from haulmap.runtime.scratch import release, releasing_shuffles
from haulmap.runtime.tasks import map_batches, get_shuffle_partitions

# Bytes of input text per grid cell, roughly two million tokens.
CELL_BYTES = 14_000_000
MIN_GRID_SIDE = 3
# On larger grids a text batch has under a thousand tokens per cell, so its messages go through a relay step.
LARGEST_DIRECT_SIDE = 44
# A sweep only processes repeated bigrams, so each task handles several cells.
CELLS_PER_TASK = 8
# Cells whose load exceeds the average by this factor are replicated for scoring.
CELL_SKEW_FACTOR = 4
RESPONSE_BATCH_SIZE = 64
REPLY_KINDS = ("for_contexts", "for_words")
SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


class RootState(NamedTuple):
    """Root restaurant state after a sweep: table count, customer count and the sum of the sampled weights of G."""

    n_tables: float
    n_customers: float
    mass: float


@dataclass(frozen=True)
class PitmanYor:
    """Shared prior and sampler settings: ``burn_in`` sweeps are discarded, then ``n_samples`` are averaged."""

    discount: float = 0.8
    strength: float = 1.0
    burn_in: int = 2
    n_samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and self.burn_in >= 0
            and self.n_samples > 0
        ):
            raise ValueError(
                "needs a discount between 0 and 1, a positive strength and at least one sample"
            )

    def unseated(self, n_tables: float | np.ndarray) -> float | np.ndarray:
        """Return the unnormalised probability of a new table in a restaurant with ``n_tables`` tables."""
        return self.strength + self.discount * n_tables


def score_documents(
    docs: DataFrame,
    is_training: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    model: PitmanYor = PitmanYor(),
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score all rows. Other columns are not read.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended; null or empty
    text yields only that token. The result has one row per ``doc_id``, so rows with a duplicate or null id are
    summed. Its columns are ``n_tokens``; ``n_known``, the tokens seen in training; ``train_tokens``;
    ``base_score``, the log10 probability under a unigram model with add-0.5 smoothing; ``score``, the log10
    probability under the bigram model, with each token's probability averaged over the samples; and the per-token
    ``perplexity``. With no training rows, every token maps to the unknown word and has probability 1.
    """
    spark = docs.sparkSession
    text_col = sanitize_text(text).alias("text")
    n_bytes = docs.agg(F.sum(octet_length(text))).first()[0] or 0
    side = max(MIN_GRID_SIDE, math.ceil(math.sqrt(n_bytes / cell_bytes)))
    grid = Grid(side, side > LARGEST_DIRECT_SIDE)
    n_cells = side**2
    n_cores = spark.sparkContext.defaultParallelism
    max_tasks = min(n_cells, max(n_cores, 2 * get_shuffle_partitions(spark)))
    default_tasks = min(max_tasks, max(n_cores, n_cells // CELLS_PER_TASK))
    id_type = docs.schema[doc_id].dataType

    def run_step(
        handler,
        *inputs: DataFrame,
        n_tasks: int = default_tasks,
        schema: StructType | str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        return process_messages_by_block(
            _union(inputs), handler, n_tasks, schema, streamed="uses"
        )

    def build_usage_messages(tag: Column, kind: DataType) -> DataFrame:
        messages = map_batches(
            docs.select(tag.alias("tag"), text_col),
            grid.split_texts,
            _schema_with_tags(kind),
        )
        return (
            run_step(
                grid.relay, messages, n_tasks=max_tasks, schema=_schema_with_tags(kind)
            )
            if grid.relayed
            else messages
        )

    with releasing_shuffles(spark):
        bigram_counts = run_step(
            grid.count_cell,
            build_usage_messages(is_training.eqNullSafe(True), BooleanType()),
            n_tasks=max_tasks,
        )
        cells, load = store(bigram_counts, "cell", "repeated")
        word_counts = map_batches(cells["cell"], grid.report_words, MESSAGE_SCHEMA)
        shards, totals = store(
            run_step(count_shard, word_counts),
            "words",
            "tokens",
            "all_routes",
            "repeated_routes",
        )
        sampler = _Sampler(model, totals["words"], totals["tokens"])
        root_states, seatings, root_seatings = _run_chain(
            sampler, run_step, cells["repeated"], shards
        )

    estimates = run_step(
        _send_estimates, shards["words"], shards["all_routes"], *root_seatings
    )
    n_replicas = ceil(col("amount") * n_cells / max(load["cell"], 1)).alias("_copies")
    salting = Salting(
        ("block",),
        cells["cell"]
        .select("block", n_replicas)
        .where(col("_copies") > CELL_SKEW_FACTOR),
    )
    model_state = salting.repeat(_union([cells["cell"], estimates, *seatings]))
    salted = _union(
        [
            model_state,
            salting.deal(build_usage_messages(col(doc_id), id_type), "sender"),
        ]
    )
    # Give each additional replica of a cell its own block id, which maps to the next task.
    salted = salted.withColumn(
        "block", col("block") + col("_salt") * (n_cells * max_tasks + 1)
    ).drop("_salt")
    responses = run_step(
        partial(sampler.score_cell, root_states),
        salted,
        n_tasks=max_tasks,
        schema=_schema_with_tags(id_type),
    )
    schema = StructType(
        [StructField("doc_id", id_type), *StructType.fromDDL(SCORE_SCHEMA)]
    )
    batch_scores = process_messages_by_block(
        responses, _sum_scores, max_tasks, schema, streamed="scores"
    )
    scores = batch_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in schema.names[1:])
    )
    train_tokens = f"{int(totals['tokens'])}L AS train_tokens"
    perplexity = "power(10, -score / n_tokens) AS perplexity"
    return scores.selectExpr(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score", perplexity
    )


def _run_chain(
    sampler: "_Sampler", step, repeated_bigrams: DataFrame, shards: dict[str, DataFrame]
) -> list[tuple]:
    """Run Gibbs sweeps from one table per dish. Return the root states, cell seatings and root seatings after burn-in."""
    model = sampler.model
    shard_inputs = (shards["words"], shards["repeated_routes"])

    def resample_root(
        sweep: int, n_tables: float, *table_counts: DataFrame
    ) -> tuple[dict[str, DataFrame], RootState]:
        sampled = step(
            partial(sampler.reseat_root, sweep, n_tables), *shard_inputs, *table_counts
        )
        messages, totals = store(
            sampled, *REPLY_KINDS, "root_seating", *RootState._fields
        )
        return messages, RootState(*(totals[name] for name in RootState._fields))

    # The root has between one table per word and one per token, so initialise it at the geometric mean.
    (root_messages, root), samples = (
        resample_root(0, math.sqrt(sampler.n_words * sampler.n_tokens)),
        [],
    )
    for sweep in range(1, model.burn_in + model.n_samples + 1):
        resample_cell = partial(sampler.reseat_cell, sweep, root)
        cell_messages, _ = store(
            step(
                resample_cell,
                repeated_bigrams,
                *(root_messages[kind] for kind in REPLY_KINDS),
            ),
            "tally",
            "seating",
        )
        if sweep <= model.burn_in + 1:
            release(root_messages[WHOLE])
        root_messages, root = resample_root(
            sweep, root.n_tables, cell_messages["tally"]
        )
        if sweep <= model.burn_in:
            release(cell_messages[WHOLE])
        samples.append((root, cell_messages["seating"], root_messages["root_seating"]))
    return list(zip(*samples[model.burn_in :]))


@dataclass(frozen=True)
class _Sampler:
    """Per-block sampling and scoring for a corpus with ``n_words`` distinct words in ``n_tokens`` training tokens."""

    model: PitmanYor
    n_words: float
    n_tokens: float

    def reseat_root(
        self, sweep: int, n_tables: float, shard: int, inbox: Inbox, _
    ) -> Iterator[Columns]:
        """Sum the cells' table counts per word, resample the root seating, and emit samples of x and G."""
        discount = self.model.discount
        shape = self.model.strength / self.model.discount
        _, *table_counts = unpack(inbox["words"][0])
        routes = [
            route
            for route in RoutingTable(*unpack(inbox["repeated_routes"][0])).by_cell()
            if len(route[2])
        ]
        for (_, role, indices), message in zip(routes, inbox["tally"]):
            table_counts[role][indices] += unpack(message)[0]
        context_tables, customers = table_counts

        # Every shard samples the root's x from the same random stream, so they all get the same value.
        root_x = self._chance(sweep).gamma(shape + n_tables)
        rng = self._chance(sweep, 1, shard)
        weight = np.full(len(customers), discount * root_x / (self.n_words + 1))
        root_tables = sample_table_counts(customers, weight, discount, rng)
        samples = rng.gamma(shape + context_tables), rng.gamma(
            customers - discount * root_tables
        )
        totals = RootState(root_tables.sum(), customers.sum(), samples[1].sum())
        yield messages_to_columns(
            [
                *(
                    Message(
                        cell,
                        REPLY_KINDS[role],
                        shard,
                        pack(np.float32(samples[role][idx])),
                    )
                    for cell, role, idx in routes
                ),
                *(
                    Message(shard, name, amount=float(amount))
                    for name, amount in totals._asdict().items()
                ),
                Message(
                    shard,
                    "root_seating",
                    sweep,
                    pack(context_tables, customers, root_tables),
                ),
            ]
        )

    def reseat_cell(
        self, sweep: int, root: RootState, cell: int, inbox: Inbox, _
    ) -> Iterator[Columns]:
        """Sample table counts for repeated bigrams and send the shards the counts in excess of one per bigram."""
        counts, context_shards, context_idx, word_shards, word_idx = unpack(
            inbox["repeated"][0]
        )
        if not len(counts):
            return
        [x], [word_weights] = (gather_from_shards(inbox[kind]) for kind in REPLY_KINDS)
        new_table_weight = self.model.unseated(root.n_tables)
        g = (word_weights.astype(float) + new_table_weight / (self.n_words + 1)) / (
            root.mass + new_table_weight
        )
        weight = self.model.discount * x[context_idx] * g[word_idx]
        table_counts = sample_table_counts(
            counts, weight, self.model.discount, self._chance(sweep, 2, cell)
        )
        messages = [Message(cell, "seating", sweep, pack(table_counts))]
        for role, (shards, member_idx) in enumerate(
            ((context_shards, context_idx), (word_shards, word_idx))
        ):
            messages += scatter_to_shards(
                shards,
                "tally",
                2 * cell + role,
                *sum_by_group(member_idx, table_counts - 1),
            )
        yield messages_to_columns(messages)

    def score_cell(
        self,
        root_states: Sequence[RootState],
        _: int,
        inbox: Inbox,
        usage_messages: Iterator[Message],
    ) -> Iterator[Columns]:
        """For each text batch, emit per-document partial sums over the tokens that belong to this cell."""
        cell = Cell(*unpack(inbox["cell"][0]))
        discount = self.model.discount
        context_idx, word_idx = cell.members
        (n_customers, *n_tables), (word_counts, *root_counts) = (
            gather_from_shards(inbox[kind]) for kind in REPLY_KINDS
        )
        weight = np.zeros(len(cell.pairs))
        table_counts = np.minimum(cell.counts, 1)
        for k, root in enumerate(root_states):
            if inbox["seating"]:
                table_counts[cell.counts > 1] = unpack(inbox["seating"][k])[0]
            root_weight = root_counts[2 * k] - discount * root_counts[2 * k + 1]
            root_weight += self.model.unseated(root.n_tables) / (self.n_words + 1)
            root_prob = root_weight / (self.model.strength + root.n_customers)
            weight += (
                cell.counts
                - discount * table_counts
                + self.model.unseated(n_tables[k])[context_idx] * root_prob[word_idx]
            )
        base_score = np.log10(
            (word_counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))
        )
        score = np.log10(
            weight / len(root_states) / (self.model.strength + n_customers)[context_idx]
        )
        for message in usage_messages:
            usage, tag_idx = decode_usage_message(message)
            pair_idx = np.searchsorted(
                cell.pairs, usage.renumbered(cell.contexts, cell.words)
            )
            counts = sum_by_group(
                tag_idx,
                usage.counts,
                usage.counts * (word_counts[word_idx[pair_idx]] > 0),
            )
            log_probs = (
                np.bincount(tag_idx, usage.counts * values)
                for values in (base_score[word_idx[pair_idx]], score[pair_idx])
            )
            yield messages_to_columns(
                [
                    Message(
                        message.sender,
                        "scores",
                        data=pack(*counts, *log_probs),
                        tags=message.tags,
                    )
                ]
            )

    def _chance(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng([self.model.seed, *stream_ids])


def _send_estimates(shard: int, inbox: Inbox, _) -> Iterator[Columns]:
    """Send each cell its words' token counts and, per sample, the context table counts or root counts per word."""
    n_tokens = unpack(inbox["words"][0])[0]
    samples = list(map(unpack, inbox["root_seating"]))
    context_stats = [n_tokens, *(sample[0] for sample in samples)]
    word_stats = [n_tokens, *(column for sample in samples for column in sample[1:])]
    yield messages_to_columns(
        Message(
            cell,
            REPLY_KINDS[role],
            shard,
            pack(*(column[idx] for column in (context_stats, word_stats)[role])),
        )
        for cell, role, idx in RoutingTable(*unpack(inbox["all_routes"][0])).by_cell()
    )


def _sum_scores(_: int, __: Inbox, answers: Iterator[Message]) -> Iterator[Columns]:
    """Aggregate the cells' partial scores by document for one text batch."""
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    tables = []
    while batch := [
        pa.table([message.tags, *unpack(message)], names)
        for message in islice(answers, RESPONSE_BATCH_SIZE)
    ]:
        by_document = pa.concat_tables(tables + batch).group_by(
            "doc_id", use_threads=False
        )
        tables = [
            by_document.aggregate([(name, "sum") for name in names[1:]]).rename_columns(
                names
            )
        ]
    yield table_to_columns(tables[0])


def _schema_with_tags(kind: DataType) -> StructType:
    return StructType.fromDDL(MESSAGE_SCHEMA).add("tags", ArrayType(kind))


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
