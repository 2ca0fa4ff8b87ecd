"""What the text operators leave behind in a Python process that Spark uses again.

All words here are made up for the tests.
"""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCORE = """
import re
import numpy as np
import pyarrow as pa
from linkreg.llm import quality
from linkreg.llm.workers import releasing

def held():
    return sum(map(int, re.findall(r"Pss_Anon:\\s+(\\d+)", open("/proc/self/smaps_rollup").read()))) / 1024

def texts(first, last):
    for n in range(first, last, 200_000):
        yield pa.array([" ".join(f"word{i}{'.!?*#$%&'[i // 50_000 % 8] * (1 + i // 400_000)}" for i in range(at, at + 100)) for at in range(n, n + 200_000, 100)])

model = quality.QualityModel(np.zeros(quality.BUCKETS), 0.0)
for last in (200, 600_000):
    before = held()
    for _ in releasing(quality.score_batches(model, texts(0, last))):
        pass
print(held() - before)
"""

ENCODE = """
import os, sys
from linkreg.llm import queries, token_files
words, _ = token_files._word_ids(queries.tokenizer_path(queries.BYTE_TOKENIZER))
before = len(os.listdir("/proc/self/task"))
words([f"word{i}" for i in range(10_000)])
print(len(os.listdir("/proc/self/task")) - before)
"""

REMEMBER = """
import re
from itertools import islice, product
from linkreg.llm import queries, token_files

def held():
    return sum(map(int, re.findall(r"Pss_Anon:\\s+(\\d+)", open("/proc/self/smaps_rollup").read()))) / 1024

words, _ = token_files._word_ids(queries.tokenizer_path(queries.BYTE_TOKENIZER))
made_up = product("bcdfg", "aeiou", "klmnp", "aeiou", "rstvw", "aeiou", "bdgkz", "aeiou")
before = held()
while some := ["".join(letters) for letters in islice(made_up, 10_000)]:
    words(some)
del some
print(held() - before)
"""


def printed_by(code: str) -> float:
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, env=os.environ | {"PYTHONPATH": ROOT}, capture_output=True, text=True, check=True)
    return float(done.stdout.split()[-1])


def test_scoring_many_words_returns_its_memory():
    assert printed_by(SCORE) < 25


def test_encoding_starts_no_threads_of_its_own():
    assert printed_by(ENCODE) == 0


def test_token_files_remember_each_word_once():
    assert printed_by(REMEMBER) < 75
