import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from ledgerpanel.llm import pieces, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_table


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec.load()


def test_encode_matches_sentencepiece_for_vocabulary_whitespace_and_random_text(
    library, codec
):
    rng = random.Random(0)
    vocabulary = [library.id_to_piece(token_id) for token_id in range(len(library))]
    edge_cases = [
        " ",
        "  ",
        "▁",
        "\n",
        "\x00",
        "�",
        "😀",
        "\U0010ffff",
        "<s>",
        "=",
        "-",
        "*",
        "a",
        "aa",
        ".",
    ]
    texts = vocabulary + [
        f"{affix}{unit * n}{affix}"
        for unit in edge_cases
        for n in range(70)
        for affix in ("", "x")
    ]
    texts += [
        "".join(rng.choice(rng.choice([vocabulary, edge_cases])) for _ in range(12))
        for _ in range(5000)
    ]
    encoded = codec.encode(pa.array(texts))
    expected = library.encode(texts)
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded) == library.decode(expected)


def test_decode_matches_sentencepiece_including_control_ids_and_invalid_utf8(
    library, codec
):
    rng = random.Random(0)
    edge_case_ids = [*library.encode("  \U000e0067"), library.piece_to_id("<0x20>")]
    id_pools = [range(3), range(3, 259), range(259, 32000), edge_case_ids]
    id_sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randint(1, 8))]
        for _ in range(5000)
    ]
    assert codec.decode(pa.array(id_sequences)) == library.decode(id_sequences)


def test_sample_corpus_digests_match_sentencepiece(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text)
        hash_inputs = (",".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
        )

    corpus = read_sample_table(sample_dir)
    assert_same_rows(
        queries.piece_round_trip(spark, sample_dir),
        map(build_expected_row, corpus.doc_id, corpus.text),
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "only_null", "empty"]
)
def test_round_trips_edge_case_rows_and_empty_tables(spark, library, rows):
    encoded = pieces.encode(documents(spark, rows, clashing=True))
    assert_same_rows(
        encoded, [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    )
    assert_same_rows(
        pieces.decode(encoded),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )


def test_decodes_null_arrays_as_empty_and_invalid_ids_as_unknown(spark, library):
    encoded = spark.createDataFrame(
        [(1, None), (2, [-1, None, 2**40])], "doc_id long, ids array<long>"
    )
    assert_same_rows(
        pieces.decode(encoded), [(1, ""), (2, library.decode([library.unk_id()] * 3))]
    )
