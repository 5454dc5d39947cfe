"""Tests for sequence packing against a single-process, token-by-token deficit round-robin reference."""

from collections import Counter, deque
from fractions import Fraction
from zlib import crc32

import numpy as np
import pytest

from scorebook.llm import packing
from scorebook.llm.mixture import FRACTION_BITS, compute_quanta
from scorebook.llm.packing import assemble_windows, pack_mixture
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def corpus():
    return [
        (
            n * 37 % 211,
            generate_text(n, n % 60),
            ["web", "web", "books", "code", "web"][n % 5],
        )
        for n in range(211)
    ]


def sequential_stream(rows, tokenize, sources, weights, window):
    queues = [deque() for _ in sources]
    for doc_id, text, source in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        queue = queues[sources.index(source) if source in sources else 0]
        queue.extend(
            (doc_id, position, token) for position, token in enumerate(tokenize(text))
        )
    weights = (
        [weights[name] for name in sources]
        if weights
        else [len(queue) for queue in queues]
    )
    stream = []
    deficits = np.zeros(len(queues), np.int64)
    while any(queues):
        deficits += compute_quanta(
            np.array(
                [weight * bool(queue) for weight, queue in zip(weights, queues)], float
            ),
            window,
        )
        for i, queue in enumerate(queues):
            while queue and deficits[i] >= 1 << FRACTION_BITS:
                stream.append(queue.popleft())
                deficits[i] -= 1 << FRACTION_BITS
    return stream


def interleaved_stream(rows, tokenize, sources, num_rounds):
    queues = [
        deque(
            sequential_stream(
                [row for row in rows if row[2] == source], tokenize, [source], None, 100
            )
        )
        for source in sources
    ]
    quanta = [Fraction(len(queue), num_rounds) for queue in queues]
    deficits = [Fraction(crc32((source or "").encode()), 2**32) for source in sources]
    while any(queues):
        for i, queue in enumerate(queues):
            deficits[i] += quanta[i]
            while queue and deficits[i] >= 1:
                yield queue.popleft()
                deficits[i] -= 1


def packed_stream(segments_df, window):
    stream = []
    for segment in segments_df.orderBy("sequence_id", "offset").collect():
        assert divmod(len(stream), window) == (segment.sequence_id, segment.offset)
        assert 0 < segment.length == len(segment.ids) // 4 <= window - segment.offset
        stream += [
            (segment.doc_id, *indexed_token)
            for indexed_token in enumerate(
                np.frombuffer(segment.ids, "<u4").tolist(), segment.start
            )
        ]
    return stream


@pytest.mark.parametrize(
    "weights", [None, {None: 0.002, "books": 3, "web": 1}], ids=["natural", "weighted"]
)
def test_round_robin_order_continues_across_partitions(
    spark, vocabulary, ids_of, as_on_a_cluster, weights
):
    rows = [
        *corpus(),
        *((*row, "web") for row in make_edge_case_rows(300)),
        (400, "no source", None),
        (401, "tiny", "rare"),
    ]
    sources = list(weights or [None, "books", "code", "rare", "web"])
    segments_df = pack_mixture(
        with_conflicting_columns(documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)),
        vocabulary,
        weights,
        window=100,
    )
    assert packed_stream(segments_df, 100) == sequential_stream(
        rows, ids_of, sources, weights, 100
    )
    assert set(segments_df.select("doc_id", "doc_tokens").collect()) == {
        (row[0], len(ids_of(row[1]))) for row in rows
    }


def test_every_full_window_has_the_target_proportions(spark, vocabulary):
    token_counts = Counter()
    for segment in pack_mixture(
        documents(spark, corpus(), SOURCE_DOCUMENT_SCHEMA), vocabulary, window=256
    ).collect():
        token_counts.update(
            dict.fromkeys(
                [(segment.sequence_id, segment.source), segment.source, "all"],
                segment.length,
            )
        )
    for sequence_id in range(token_counts["all"] // 256):
        for source in ("web", "books", "code"):
            assert token_counts[sequence_id, source] == pytest.approx(
                256 * token_counts[source] / token_counts["all"], abs=3
            )


def test_sources_without_a_dedicated_queue_are_interleaved_in_a_shared_queue(
    spark, vocabulary, ids_of, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(packing, "OWN_QUEUES", 1)
    rows = [
        *corpus(),
        (400, generate_text(400, 90), None),
        (None, None, "code"),
        (500, generate_text(500, 9000), "tome"),
    ]
    outer_stream = sequential_stream(rows, ids_of, [None, "tome"], None, 2048)
    shared_stream = interleaved_stream(
        rows, ids_of, [None, "books", "code", "web"], -(-len(outer_stream) // 2048)
    )
    segments_df = pack_mixture(
        documents(spark, rows, SOURCE_DOCUMENT_SCHEMA), vocabulary
    )
    assert packed_stream(segments_df, 2048) == [
        token if token[0] == 500 else next(shared_stream) for token in outer_stream
    ]
    assert set(segments_df.select("doc_id", "doc_tokens").collect()) == {
        (row[0], len(ids_of(row[1]))) for row in rows
    }


def test_target_proportions_hold_with_many_sources(spark, vocabulary, ids_of):
    rows = [
        *((n, generate_text(n, 30), f"site{n % 400}") for n in range(800)),
        (900, generate_text(900, 9000), "tome"),
    ]
    source_to_index = {source: i for i, source in enumerate({row[2] for row in rows})}
    segments = pack_mixture(
        documents(spark, rows, SOURCE_DOCUMENT_SCHEMA), vocabulary
    ).collect()
    token_counts = np.zeros(
        (max(segment.sequence_id for segment in segments) + 1, len(source_to_index))
    )
    for segment in segments:
        token_counts[
            segment.sequence_id, source_to_index[segment.source]
        ] += segment.length
    assert token_counts.sum() == sum(len(ids_of(row[1])) for row in rows)
    target_counts = (
        np.outer(token_counts.sum(axis=1), token_counts.sum(axis=0))
        / token_counts.sum()
    )
    # A window may end mid-round, so a source can deviate by its share of one round plus its deficit.
    assert (
        np.abs((token_counts - target_counts).cumsum(axis=0)) - target_counts[0]
    ).max() <= 1


def test_windows_are_assembled_and_padded(spark, vocabulary, ids_of):
    segments_df = pack_mixture(
        documents(
            spark, [(1, "a b", "web"), (2, "c d", "web")], SOURCE_DOCUMENT_SCHEMA
        ),
        vocabulary,
        window=4,
    )
    first, second = (
        assemble_windows(segments_df, window=4).orderBy("sequence_id").collect()
    )
    assert np.frombuffer(first.ids + second.ids, "<u4").tolist() == [
        *ids_of("a b"),
        *ids_of("c d"),
        0,
        0,
    ]
    assert (first.n_tokens, first.offsets, second.n_tokens) == (4, [0, 3], 2)


def test_empty_table_and_invalid_weights(spark, vocabulary):
    empty_df = documents(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert pack_mixture(empty_df, vocabulary).collect() == []
    with pytest.raises(ValueError):
        pack_mixture(empty_df, vocabulary, {"web": 0})
