"""Test passage and substring deduplication against a brute-force, set-based reference."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.llm import passages, suffix_dedup, tally
from fareline.llm.arrays import lengths_to_offsets, expand_ranges
from fareline.llm.hashing import find_minimizer_runs
from fareline.llm.passages import remove_repeated_passages
from fareline.llm.prefix_free import sorted_suffixes, suffix_ranks
from fareline.llm.suffix_dedup import remove_repeated_substrings
from tests.comparing import get_physical_plan, collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_words

BYTE_FRAGMENTS = (b"a", b"b", b"\x00", b"\xff", b"abab", b"mississippi")
REPETITIVE_BYTES = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=60).map(b"".join)
PASSAGE = " ".join(generate_words(random.Random(1), 30))


@pytest.fixture(params=["usual limits", "tiny limits"])
def tiny(request, monkeypatch):
    """Optionally lower the limits so a small corpus exercises multiple hops, multiple automata and hot anchors."""
    if request.param == "tiny limits":
        monkeypatch.setattr(tally, "MAX_FAN_OUT", 4)
        monkeypatch.setattr(passages, "_WORDS_PER_AUTOMATON", 300)
        monkeypatch.setattr(passages, "_MATCHES_AT_ONCE", 50)
        monkeypatch.setattr(suffix_dedup, "HOT_BITS", 3)
    return request.param == "tiny limits"


def test_removes_passages_seen_in_earlier_documents(spark, corpus, tiny):
    width = 3 if tiny else 13
    removal_flags = brute_force.flag_repeated_words(corpus, width)
    actual = collect_sorted(
        remove_repeated_passages(
            create_documents_df(spark, corpus), width, block_bytes=30_000
        )
    )
    for (doc_id, text, *stats), (_, original) in zip(
        actual, sorted(corpus), strict=True
    ):
        flags = removal_flags[doc_id]
        assert stats == [len(flags), sum(flags), brute_force.find_flagged_spans(flags)]
        assert brute_force.split_words(text) == brute_force.drop_flagged(
            brute_force.split_words(original), flags
        )
        assert any(flags) or text == original


def test_removes_previously_seen_substrings(spark, corpus, tiny):
    width = 11 if tiny else 100
    removal_flags = brute_force.flag_repeated_bytes(corpus, width)
    actual = collect_sorted(
        remove_repeated_substrings(
            create_documents_df(spark, corpus), width, block_bytes=30_000
        )
    )
    for (doc_id, text, *stats, kept_bytes), (_, original) in zip(
        actual, sorted(corpus), strict=True
    ):
        flags = removal_flags[doc_id]
        assert stats == [len(flags), sum(flags), brute_force.find_flagged_spans(flags)]
        assert list(kept_bytes or b"") == brute_force.drop_flagged(
            (original or "").encode(), flags
        )
        assert any(flags) or text == original


@pytest.mark.parametrize(
    ("remove", "texts"),
    [
        (remove_repeated_passages, [PASSAGE, PASSAGE, "new\n"]),
        (remove_repeated_substrings, ["", PASSAGE, "new\n"]),
    ],
)
def test_handles_null_ids_duplicate_ids_and_column_name_collisions(
    spark, remove, texts
):
    docs_df = create_documents_df(
        spark, [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, f"new\n{PASSAGE}")]
    )
    extra_columns = [
        "'kept' AS block",
        "array(1) AS other_columns",
        "string(NULL) AS `a.b`",
        "'x' AS N_Removed",
    ]
    deduped_df = remove(docs_df.selectExpr("int(doc_id)", "text", *extra_columns))
    assert deduped_df.dtypes[0] == ("doc_id", "int") and deduped_df.dtypes[5] == (
        "n_removed",
        "bigint",
    )
    expected = [
        (doc_id, text, "kept", [1], None)
        for doc_id, text in zip((1, 1, 2), texts, strict=True)
    ]
    assert (
        collect_sorted(deduped_df, "doc_id", "text", "block", "other_columns", "`a.b`")
        == expected
    )


def test_matches_passages_from_every_row_with_a_duplicate_id(spark):
    other_passage = " ".join(generate_words(random.Random(2), 20))
    rows = [
        (0, "short"),
        (1, None),
        (1, f"a {PASSAGE}"),
        (1, f"b c {other_passage}"),
        (2, f"{other_passage} own {PASSAGE}"),
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), block_bytes=200
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == [*rows[:-1], (2, "own ")]


@settings(deadline=None, database=None)
@given(
    REPETITIVE_BYTES.filter(bool),
    st.integers(1, 4),
    st.integers(1, 8),
    st.sampled_from([3, 20, 1000]),
)
def test_prefix_free_parsing_sorts_suffixes(text, trigger_bytes, phrase_bytes, depth):
    order = sorted_suffixes(
        np.frombuffer(text, np.uint8),
        np.arange(len(text)),
        depth,
        trigger_bytes,
        phrase_bytes,
    )
    assert sorted(order) == list(range(len(text)))
    assert [text[pos : pos + depth] for pos in order] == sorted(
        text[pos : pos + depth] for pos in range(len(text))
    )


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, max_size=5), st.integers(1, 12))
def test_each_window_is_in_one_minimizer_run_and_equal_windows_share_an_anchor(
    texts, width
):
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    runs = find_minimizer_runs(
        np.frombuffer(data, np.uint8), offsets, width, (width + 2) // 3
    )
    starts = expand_ranges(runs.starts, runs.windows)
    anchors = np.repeat(runs.anchors, runs.windows)
    assert list(starts) == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - width + 1)
    ]
    windows = [data[pos : pos + width] for pos in starts]
    assert len(set(zip(windows, anchors, strict=True))) == len(set(windows))
    for start, count, _, anchor_repeats in zip(*runs, strict=True):
        assert (
            anchor_repeats
            or len({data[pos : pos + width] for pos in range(start, start + count)})
            == count
        )


def test_suffixes_with_final_rank_are_not_sorted_again():
    text = np.frombuffer(random.Random(3).randbytes(5000) + b"ab" * 100, np.uint8)
    with patch.object(np, "argsort", wraps=np.argsort) as argsort_spy:
        suffix_ranks(text, np.array([0, len(text)]), 100)
    first_size, *later_sizes = (
        len(call.args[0]) for call in argsort_spy.call_args_list
    )
    assert first_size == len(text) and 0 < max(later_sizes) <= 200


def test_shard_emits_exact_duplicates_per_batch_and_sorts_only_candidate_runs():
    def make_batch(texts):
        rows = []
        for doc_id, text in texts.items():
            runs = find_minimizer_runs(
                np.frombuffer(text, np.uint8), np.array([0, len(text)]), 12, 4
            )
            for start, num_windows in zip(
                runs.starts.tolist(), runs.windows.tolist(), strict=True
            ):
                run_bytes = text[start : start + num_windows + 11]
                rows.append(
                    {
                        "stretch": run_bytes,
                        "doc_id": doc_id,
                        "start": start,
                        "windows": num_windows,
                    }
                )
        return pa.RecordBatch.from_pylist(rows)

    def expand_windows(batch):
        doc_ids, starts, window_counts = (
            np.array(batch[name]) for name in ("doc_id", "start", "windows")
        )
        return sorted(
            zip(
                np.repeat(doc_ids, window_counts),
                expand_ranges(starts, window_counts),
                strict=True,
            )
        )

    first = make_batch({5: b"ABCDEFGHIJKLM", 6: b"ABCDEFGHIJKLM", 4: b"(nopqrstuvwxy)"})
    second = make_batch(
        {1: b"ABCDEFGHIJKLM", 2: b"[nopqrstuvwxy]", 3: b"hahahahahahaha"}
    )
    with patch.object(
        suffix_dedup, "sorted_suffixes", wraps=sorted_suffixes
    ) as sort_spy:
        actual = [
            expand_windows(batch)
            for batch in suffix_dedup._iter_duplicate_windows([first, second], 12)
        ]
    assert actual == [[(6, 0), (6, 1)], [(5, 0), (5, 1)], [(3, 2), (4, 1)]]
    assert b"CDE" not in sort_spy.call_args.args[0].tobytes()


def test_minimizer_runs_are_grouped_once(spark):
    plan_tree = get_physical_plan(
        remove_repeated_substrings(create_documents_df(spark, [(1, PASSAGE)]))
    ).partition("\n\n")[0]
    assert "Window" not in plan_tree and plan_tree.count("FlatMapCoGroupsInArrow") == 2


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (2, ""), (3, "short"), (4, PASSAGE)]]
)
def test_corpus_without_repeated_substrings_is_unchanged(spark, rows):
    assert (
        collect_sorted(
            remove_repeated_substrings(
                create_documents_df(spark, rows), block_bytes=50
            ),
            "doc_id",
            "text",
        )
        == rows
    )


def test_small_arrow_batches_do_not_change_removed_spans(spark, corpus):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    removal_flags = brute_force.flag_repeated_bytes(corpus, 100)
    expected = [
        (doc_id, brute_force.find_flagged_spans(flags))
        for doc_id, flags in removal_flags.items()
    ]
    deduped_df = remove_repeated_substrings(
        create_documents_df(session, corpus), block_bytes=30_000
    )
    assert collect_sorted(deduped_df, "doc_id", "removed_spans") == sorted(expected)
