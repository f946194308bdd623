"""The whole workflow from text files to a ranking file, through saved text layouts."""

import glob
import os

import pytest

from termlens.operators.index import IndexBuild
from termlens.plans import jobs
from termlens.sources.corpus import read_text_files, text_files_corpus_size
from termlens.sources.layouts import read_text_lines

FILES = {"a.txt": "red fox, red hen\nred", "b.txt": "Red fox", "c.txt": "hen hen Hen!", "d.txt": ""}


def _read_parts(path):
    lines = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def test_files_to_ranking(spark, scratch_dir):
    corpus = f"{scratch_dir}/corpus"
    os.makedirs(corpus)
    for name, text in FILES.items():
        with open(f"{corpus}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    build = IndexBuild(read_text_files(spark, corpus), text_files_corpus_size(spark, corpus))
    jobs.build_index_job(build, f"{scratch_dir}/index")
    index_text = _read_parts(f"{scratch_dir}/index")
    assert len(index_text) == 9
    red = [line for line in index_text if line.startswith("red#####a.txt\t")]
    assert float(red[0].split("\t")[1]) == pytest.approx(1.032463, abs=1e-6)

    jobs.search_saved_index_job(
        spark, read_text_lines(spark, f"{scratch_dir}/index"), ["hen"], f"{scratch_dir}/scores", f"{scratch_dir}/q1"
    )
    jobs.rank_saved_scores_job(
        spark, read_text_lines(spark, f"{scratch_dir}/scores"), f"{scratch_dir}/ranking", f"{scratch_dir}/q2"
    )
    ranking = [line.split("\t") for line in _read_parts(f"{scratch_dir}/ranking")]
    assert [doc for _, doc in ranking] == ["c.txt", "a.txt"]
    assert [float(s) for s, _ in ranking] == pytest.approx([1.319719, 0.477121], abs=1e-6)
