from __future__ import annotations

import os

import pytest

from topiclinks.llm.pieces import decode, decode_ids, encode, encode_batch, load_pieces


@pytest.fixture(scope="module")
def model_file(tokenizers) -> str:
    return os.path.join(tokenizers, "piece_bpe_32k.model")


def all_ways(model, text: str) -> list[tuple[float, list[int]]]:
    """Every segmentation of a short text, best first."""
    ways = [[] for _ in range(len(text) + 1)]
    ways[0] = [(0.0, [])]
    for stop in range(1, len(text) + 1):
        for start in range(stop):
            piece = text[start:stop]
            if piece in model.pieces:
                score, ids = model.scores[piece], [model.pieces[piece]]
            elif len(piece) == 1:
                score, ids = model.spelt, [int(model.byte_id[b]) for b in piece.encode()]
            else:
                continue
            ways[stop] += [(s + score, way + ids) for s, way in ways[start]]
    return sorted(ways[-1], key=lambda way: -way[0])


@pytest.mark.parametrize("text", ["a b", "hello  wo", "x\n▁ é①q", " ", "\n\n ab", "aaaaaaaa", "the cat is", "\x00\x7f"])
def test_n_best_match_all_segmentations(model_file, text):
    model = load_pieces(model_file)
    ids, _, scores, others = encode_batch(model, [text], 5)
    ids, want = ids.tolist(), all_ways(model, " " + text)
    assert [scores[0]] + [o["score"] for o in others[0]] == pytest.approx([s for s, _ in want[:6]])
    found = [ids]
    for other in others[0]:
        way = ids
        for change in sorted(other["changes"], key=lambda c: -c["start"]):
            way = way[:change["start"]] + change["ids"] + way[change["stop"]:]
        found.append(way)
    assert all(way in [w for _, w in want] for way in found)
    assert len({tuple(way) for way in found}) == len(found)
    assert all(decode_ids(model, way) == text for way in found)


def test_round_trip(documents, no_documents, model_file):
    encoded = encode(documents, model_file, check=True)
    assert encoded.where("not restored").count() == 0
    back = {r.doc_id: r.text for r in decode(encoded, model_file).collect()}
    assert back == {r.doc_id: r.text or "" for r in documents.collect()}
    assert encode(no_documents, model_file).count() == 0
