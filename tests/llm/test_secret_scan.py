"""Secrets in code and configuration.  All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from playmart.llm.secret_scan import document_secrets, find_secrets, secret_places
from tests.conftest import data_dir

VALUE = "q7Zk2mXw9Lr4Tb8v"


def literals(text):
    return [(text[p[0] : p[2]], p[3]) for p in find_secrets(pa.array([text]))[0] if p[1] == "literal"]


@pytest.mark.parametrize(
    ("text", "name"),
    [
        (f'db_password = "{VALUE}"', "db_password"),
        (f"clientSecret: '{VALUE}',", "clientSecret"),
        (f'{{"user": "me", "passphrase" : "{VALUE}"}}', "passphrase"),
        (f"export AUTH_TOKEN={VALUE}\n", "AUTH_TOKEN"),
        (f'password: str = "{VALUE}"', "password"),
        (f'config["access_key"] = "{VALUE}"', "access_key"),
        (f'connect("host", pwd="{VALUE}", port=7)', "pwd"),
        (f"run --password={VALUE} now", "password"),
        (f'seed = "{VALUE}"\nother = seed\nsigning_key = other', "signing_key"),
        (f'a = token = "{VALUE}"', "token"),
        (f'they\'re here: private_key := `{VALUE}`', "private_key"),
    ],
)
def test_literals_of_sensitive_names(text, name):
    assert literals(text) == [(VALUE, name)]


@pytest.mark.parametrize(
    "text",
    [
        f'colour = "{VALUE}"',
        'password = "changeme-example"',
        'password = input("Type your password, please: ")',
        "token == 'q7Zk2mXw9Lr4Tb8v'",
        "The secret: internationally known recipes",
        "max_tokens = 4096",
        'password = ""',
        "password =",
        "=",
        f'loop = other\nother = loop\nname = "{VALUE}"',
    ],
)
def test_what_is_no_secret(text):
    assert literals(text) == []


def test_both_parts_of_a_joined_literal():
    text = 'tail = "Lr4Tb8vQp3Ns6"\nsecret = "q7Zk2mXw9Yd5" + tail'
    assert literals(text) == [("Lr4Tb8vQp3Ns6", "secret"), ("q7Zk2mXw9Yd5", "secret")]


def plain_search(text):
    """Places of the fixed patterns, one match after another."""
    found = []
    assign = re.compile("(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
    found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [place for _, _, place in sorted(found)]


def test_fixed_patterns_equal_a_plain_search():
    pick = random.Random(2)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "toKen", "ſecret", ":", "=", " ", '"', "'", "AKIA", "ABCDEFGH", "0123456789abcdef", "beef", "-", "🙂", "\n", "x" * 12]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 14))) for _ in range(20_000)]
    for text, found in zip(texts, find_secrets(pa.array(texts))):
        assert [f"{k}:{a}:{b}" for a, k, b, *_ in found if k != "literal"] == plain_search(text), text


def test_odd_rows(documents, odd_rows):
    rows = [*odd_rows, (9, f"🙂 secret = '{VALUE}'"), (9, None)]
    found = secret_places(documents(rows)).collect()
    assert len(found) == len(rows)
    assert [[(p.kind, p.start, p.end) for p in r.places] for r in found if r.places] == [[("assign", 2, 28), ("literal", 12, 28)]]
    assert secret_places(documents(rows).limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, folder):
    texts = [r.text or "" for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("text").collect()]
    found = document_secrets(spark, data_dir(folder)).collect()
    expected = [plain_search(t) for t in texts]
    assert any(expected)
    assert sorted(r.base_sha256 for r in found) == sorted(hashlib.sha256(",".join(e).encode()).hexdigest() for e in expected)
    assert sum(r.n_assign + r.n_access + r.n_hex for r in found) == sum(map(len, expected))
