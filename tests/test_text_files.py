"""Reading a corpus of text files: base names, hidden and empty files."""

import os

from pyspark.sql import functions as F

from termlens.operators.index import IndexBuild
from termlens.sources.corpus import read_text_files, text_files_corpus_size


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_files_corpus(spark, scratch_dir):
    c = f"{scratch_dir}/c"
    _write(f"{c}/a.txt", b"x\r\ny\rz\n")
    _write(f"{c}/b c%.txt", b"q\n")
    _write(f"{c}/k=v.txt", b"k\n")
    _write(f"{c}/empty.txt", b"")
    _write(f"{c}/_SUCCESS", b"junk\n")
    _write(f"{c}/.h", b"junk\n")
    lines = read_text_files(spark, c)
    got = sorted((r.doc_id, r.line) for r in lines.collect())
    assert got == [("a.txt", "x"), ("a.txt", "y"), ("a.txt", "z"), ("b c%.txt", "q"), ("k=v.txt", "k")]
    assert text_files_corpus_size(spark, c).collect()[0].n_docs == 4


def test_same_base_name_merges(spark, scratch_dir):
    _write(f"{scratch_dir}/c/a.txt", b"w v\n")
    _write(f"{scratch_dir}/c2/a.txt", b"w")
    paths = [f"{scratch_dir}/c", f"{scratch_dir}/c2"]
    build = IndexBuild(read_text_files(spark, paths), text_files_corpus_size(spark, paths))
    counts = {(r.term, r.doc_id): r.n for r in build.counts.collect()}
    assert counts == {("w", "a.txt"): 2, ("v", "a.txt"): 1}
    assert build.n_docs.collect()[0].n_docs == 1
