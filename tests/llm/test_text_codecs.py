"""Encoding, packing and pseudonyms against the public libraries and by round trip."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from velostar.llm import packing, pieces, pseudonyms

ALPHABETS = ("ab  eetthh\n\té日🎉1▁.,", "aetionsr", "ab  é'st\n\t\xa0　日🎉1\x85., ")


def texts(count: int = 400) -> list[str]:
    rng = random.Random(1)
    # Two words made to have one hash modulo 2**64, whatever its base.
    twins = ["".join("ab"[(i.bit_count() + turn) % 2] for i in range(2048)) for turn in (0, 1)]
    odd = [*twins, "", " ", "  ", " a  b ", "a\n\nb\t c", "▁x ▁", "<s> </s><0x41>", "a" * 3000, "it's  \n\n x", "<|endoftext|> a"]
    return odd + ["".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(1, 80))) for _ in range(count)]


def rows_of(encoder, column: pa.Array) -> list[list[int]]:
    return [ids[a:b].tolist() for _, ids, ends in encoder.blocks(column) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def test_pieces_match_the_library():
    import sentencepiece

    raw = pieces.read_model()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=raw), pieces.PieceModel(raw)
    found, expected = rows_of(own.encoder(), pieces.prepared(pa.array(texts()))), library.encode(texts())
    assert found == expected
    assert [own.decode(np.array(ids, int)) for ids in found] == library.decode(expected)


def test_pieces_of_nulls_and_an_empty_table(spark):
    schema = "doc_id long, text string, ids string"
    docs = spark.createDataFrame([(1, None, "x"), (2, "a b", None)], schema)
    encoded = pieces.encode(docs, pieces.read_model())
    assert {r.doc_id: r.ids[-1] for r in encoded.collect()} == {1: 2, 2: 2}
    assert {r.doc_id: r.text for r in pieces.decode(encoded, pieces.read_model()).collect()} == {1: "", 2: "a b"}
    assert pieces.round_trip_digests(docs.limit(0), pieces.read_model()).count() == 0


def test_segments_encode_like_whole_texts():
    from tokenizers import Tokenizer

    vocabulary = packing.read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    expected = [e.ids for e in library.encode_batch(texts(), add_special_tokens=False)]
    found = [ids.tolist() for _, run in packing.token_ids(vocabulary, pa.array(texts())) for ids in run]
    assert found == expected and any(library.token_to_id("<|endoftext|>") in ids for ids in expected)


def test_every_token_is_packed_once(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, *texts(150), "word " * 5000])], "doc_id long, text string")
    packed = packing.pack_documents(docs, packing.read_vocabulary()).toPandas()
    for _, own in packed.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == own.doc_tokens.iloc[0]
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        total = int(own.length.sum())
        assert total <= 2048 and total & (total - 1) == 0
    assert packed[packed.doc_id == 0].ids_crc32.tolist() == [zlib.crc32(np.array([1], "<u4").tobytes())]


def test_packing_keeps_all_three_limits():
    limits, rng = packing.Limits(tokens=64, segments=3, loss_tokens=40), np.random.default_rng(0)
    examples = [packing.Example(i, np.arange(n, dtype="<u4"), prompt=int(n) // 3) for i, n in enumerate(rng.integers(1, 90, 200))]
    pieces_of: dict[int, list] = {}
    for example, start, length, sequence, _ in packing.Packer(limits, 0).pack(examples, last=True):
        pieces_of.setdefault(sequence, []).append((length, start + length - min(max(start, example.prompt), start + length)))
    assert sum(n for own in pieces_of.values() for n, _ in own) == sum(len(e.ids) for e in examples)
    assert all(len(own) <= 3 and sum(n for n, _ in own) <= 64 and sum(m for _, m in own) <= 40 for own in pieces_of.values())


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutations_are_one_to_one(size):
    permutation = pseudonyms.Permutation(b"test")
    moved = [permutation.move(i, size, "x") for i in range(size)]
    assert sorted(moved) == list(range(size)) and [permutation.move(m, size, "x", back=True) for m in moved] == list(range(size))


def test_pseudonyms_keep_format_links_and_way_back(spark):
    # Made-up personal data.
    text = "2024-02-29 or 29.02.2024, 12/31/1999, 10.1.2.3, +1 (017) 555-7713, 4111 1111 1111 1111 and 4111111111111111, v 4.0."
    permutation = pseudonyms.Permutation(b"test")
    new, counts = pseudonyms.replace(text, permutation)
    assert counts == {"email": 0, "date": 3, "address": 1, "phone": 1, "number": 2}
    assert pseudonyms.replace(new, permutation, back=True)[0] == text
    spaced, joined = new.split(", ")[4].split(" and ")
    assert spaced.replace(" ", "") == joined != "4111111111111111" and pseudonyms.luhn_digit(joined[:-1]) == joined[-1]
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.n_date for r in pseudonyms.pseudonymise(docs, b"test").collect()} == {1: 3, 2: 0}


def test_equal_phones_get_equal_pseudonyms():
    # Made-up phone numbers, and numbers that are none.
    same = [
        ["+49 170 1234567", "+491701234567", "+49 (0)170 1234567", "+49-170-123-4567"],
        ["+1 (212) 555-0123", "+12125550123", "(212) 555-0123", "212-555-0123", "1 212 555 0123", "212.555.0123"],
        ["+33 1 23 45 67 89", "+33123456789"],
        ["01 23 45 67 89", "0123456789", "01.23.45.67.89"],
        ["0170 1234567", "(0170) 1234567", "0170/1234567", "01701234567"],
        ["020 7946 0958", "(020) 7946 0958"],
    ]
    permutation = pseudonyms.Permutation(b"test")
    found = []
    for group in same:
        new = [pseudonyms.replace(f"Call {phone}, now.", permutation) for phone in group]
        assert all(counts["phone"] == 1 for _, counts in new)
        assert [pseudonyms.replace(text, permutation, back=True)[0] for text, _ in new] == [f"Call {phone}, now." for phone in group]
        # The last nine digits leave out codes and most zeros dialled before them.
        found.append({"".join(filter(str.isdigit, text))[-9:] for text, _ in new})
        assert len(found[-1]) == 1 and "".join(filter(str.isdigit, group[0]))[-9:] not in found[-1]
    for text in ("01-02-2024 10:30", "12 (2019) 1023-1045", "1 000 000 000", "0.123456789", "id 0000012345"):
        assert pseudonyms.replace(text, permutation)[1]["phone"] == 0


def test_tokenizer_folder_is_given():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
