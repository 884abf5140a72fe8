import os
from collections import defaultdict

import numpy as np
import pytest

from idweave.llm.packing import HarmonicPacker, pack_documents
from idweave.llm.word_tokens import WordTokenizer

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made-up texts with what could break encoding part by part.
TRICKY = ["", " ", "a", "Don't stop. It's 5%, isn't it?\nNo\n\nYes  two spaces", "x²½ é İstanbul (a) [b]--c, d\n", "tab\there\r\nnul\0end",
          "<|endoftext|> and a<|endoftext|>b", "漢字 かな ελληνικά ΟΔΟΣ. ß ﬁ", "one two one two ,one ,, two.\n.x", "word\u00a0nbsp\u2003 \u2028line"]
TRICKY.append(" ".join(chr(c) * 2 + chr(c + 1) for c in range(0x21, 0x180)))


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_parts_give_the_ids_of_whole_texts(name):
    tokenizer = WordTokenizer(file(name))
    expected = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in TRICKY]
    for _ in range(2):  # the second time from the store
        assert [np.frombuffer(b, "<u4").tolist() for b in map(tokenizer.encode, TRICKY)] == expected
        tokenizer.size = 1 << 40  # starts anew at the next call


def test_classes_hold_fixed_numbers_of_whole_documents():
    packer = HarmonicPacker(12)
    assert not [s for i in range(8) for s in packer.add(i, b"abcd" * 5)]  # two fit, three do not
    sequences = list(packer.fill())
    assert [[p.length for p in s] for s in sequences[:2]] == [[5, 5, 2], [5, 5, 2]]
    assert sum(p.length for s in sequences + list(packer.finish()) for p in s) == 40


def test_every_id_lies_in_one_piece(spark, odd_docs):
    texts = [(100 + i, "word " * (i * 37 % 5000), "x", 1) for i in range(60)]
    docs = odd_docs.unionByName(spark.createDataFrame(texts, odd_docs.schema))
    tokenizer = WordTokenizer(file(FILES[0]))
    found, ends = defaultdict(list), 0
    for row in pack_documents(docs, file(FILES[0])).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.n_tokens == len(ids) and (len(ids) == 2048 or len(ids).bit_count() == 1)
        at = 0
        for p in row.pieces:
            assert p.offset == at and p.length > 0
            at += p.length
            found[p.doc_id, p.doc_tokens].append((p.start, ids[p.offset: at]))
        assert at == len(ids)
        ends += ids.count(1)
    assert ends == docs.count()
    for doc_id, text, *_ in set(docs.collect()):
        expected = tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        placed = sorted((start + i, token) for start, part in found[doc_id, len(expected)] for i, token in enumerate(part))
        assert placed == sorted(list(enumerate(expected)) * (2 if doc_id == 3 else 1))


def test_no_documents(no_docs):
    assert pack_documents(no_docs, file(FILES[0])).count() == 0
