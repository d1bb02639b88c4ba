"""All keys, tokens and passwords here are made up for the tests."""

import base64
import hashlib
import json
import random
import re

import numpy as np

from rechargeflow.llm.decontaminate import find_contained_items
from rechargeflow.llm.language import identify_languages, predict_language, train_language_model
from rechargeflow.llm.secrets import base_spans, confirmed_spans, find_secrets, redact, redact_secrets


def der(tag, body):
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + head + body


RSA_KEY = der(0x30, b"".join(der(2, bytes([k + 1]) * 40) for k in range(9)))
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps({"alg": "HS256"}).encode(), b'{"sub": "nobody"}', b"x" * 32))


def kinds(text):
    return [(s.kind, text[s.start : s.end]) for s in sorted(base_spans(text) + confirmed_spans(text))]


def test_patterns():
    # The first match swallows the second key word and is then too short.
    assert kinds("password: token: abcdefgh") == []
    assert kinds("PassWord = 'hunter22' api_key:abc") == [("assign", "PassWord = 'hunter22")]
    # A long s is no ASCII letter.
    assert kinds("paſsword=abcdefgh") == []
    assert kinds("é AKIA" + "A1" * 8 + " AKIA123") == [("access", "AKIA" + "A1" * 8)]
    assert kinds("x" + "0a" * 12 + "G " + "ab" * 11) == [("hex", "0a" * 12)]


def test_structure_confirms_encoded_keys():
    for text in (RSA_KEY.hex(), base64.b64encode(RSA_KEY).decode(), base64.urlsafe_b64encode(RSA_KEY).decode().rstrip("=")):
        assert ("der_key", text) in kinds(text)
        assert "der_key" not in dict(kinds(text[:-4])), "a cut key has wrong lengths"
    armoured = "-----BEGIN RSA PRIVATE KEY-----\n" + base64.encodebytes(RSA_KEY).decode() + "-----END RSA PRIVATE KEY-----"
    assert kinds(f"see {armoured}.") == [("der_key", armoured)]
    ssh = base64.b64encode(b"".join(len(f).to_bytes(4, "big") + f for f in (b"ssh-ed25519", b"k" * 32))).decode()
    assert kinds(f"ssh-ed25519 {ssh}") == [("public_key", ssh)]
    assert kinds(f"a {TOKEN} b") == [("signed_token", TOKEN)]
    assert kinds("A" * 100) == kinds(base64.b64encode(b"plain words, no key at all. " * 4).decode()) == []


def test_keys_in_settings_and_key_files():
    body = base64.b64encode(RSA_KEY).decode()
    assert kinds(f"PRIVATE_KEY={body}") == [("der_key", body)]
    lines = base64.encodebytes(RSA_KEY).decode()
    armoured = f"-----BEGIN PRIVATE KEY-----\n{lines}-----END PRIVATE KEY-----"
    for escaped in (armoured.replace("\n", "\\n"), armoured.replace("\n", "\\\\r\\\\n")):
        assert kinds(f'{{"private_key": "{escaped}\\n"}}') == [("der_key", escaped)]
    whole_file = base64.b64encode(armoured.encode()).decode()
    assert kinds(f"client-key-data: {whole_file}") == [("der_key", whole_file)]
    assert redact(f"PRIVATE_KEY={body} {whole_file}") == "PRIVATE_KEY=[secret] [secret]"
    certificate = armoured.replace("PRIVATE KEY", "CERTIFICATE")
    assert kinds(base64.b64encode(certificate.encode()).decode()) == []


def test_encrypted_keys_are_masked_and_public_ones_are_not():
    lines = lambda data: base64.encodebytes(data).decode()
    algorithm = der(0x30, der(6, b"\x2a\x86\x48"))
    by_cipher = f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0A' * 16}\n\n{lines(b'q9' * 200)}-----END RSA PRIVATE KEY-----"
    by_standard = f"-----BEGIN ENCRYPTED PRIVATE KEY-----\n{lines(der(0x30, algorithm + der(4, b'x' * 200)))}-----END ENCRYPTED PRIVATE KEY-----"
    for key in (by_cipher, by_standard, by_cipher.replace("\n", "\\n")):
        assert kinds(f"key: {key};") == [("der_key", key)] and redact(f"key: {key};") == "key: [secret];"
    assert kinds(by_cipher.replace("DEK-Info", "Comment")) == []
    public = f"-----BEGIN PUBLIC KEY-----\n{lines(der(0x30, algorithm + der(3, b'x' * 200)))}-----END PUBLIC KEY-----"
    assert kinds(public) == [("public_key", public)] and redact(public) == public


def test_many_keys_take_linear_time():
    body = base64.b64encode(RSA_KEY).decode()
    assert redact(f"{body}\n" * 20_000) == "[secret]\n" * 20_000


def test_pattern_spans_equal_a_plain_search(spark):
    rules = [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24),
    ]
    rng = random.Random(1)
    bits = ["password", "Api_Key", "token", "secret", "=", ": ", " ", "'", '"', "AKIA", "ABCDEFGH1234", "abcdef0123", "é", "\n", "x-y", "ſ", "K"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(2_000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_secrets(table).collect():
        found = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern, group, least) in enumerate(rules) for m in re.finditer(pattern, texts[row.doc_id]) if len(m[group]) >= least
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(x[2] for x in sorted(found)).encode()).hexdigest()


def test_secret_rows_and_redaction(spark):
    rows = [(1, f"a secret={'q' * 9} {TOKEN}"), (2, None), (3, ""), (None, "x" * 200_000), (3, "ab" * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_secrets(docs).collect()
    assert [r["doc_id"] for r in got] == [1, 2, 3, None, 3]
    assert got[0]["spans"].startswith("assign:2:18,signed_token:19:") and got[0]["n_confirmed"] == 1
    assert got[1]["spans"] == "" and got[1]["base_sha256"].startswith("e3b0c442")
    assert (got[4]["n_hex"], got[4]["spans"]) == (1, "hex:0:24")
    assert [r["text"] for r in redact_secrets(docs).collect()][:3] == ["a [secret] [secret]", None, ""]
    assert redact("token=" + "ab" * 12) == "[secret]"
    assert find_secrets(docs.limit(0)).count() == 0


def test_contained_items_match_brute_force(spark):
    rng = np.random.default_rng(3)
    word = lambda: f"w{rng.integers(50_000)}"
    items = [[word() for _ in range(n)] for n in (3, 5, 6, 12, 30, 60, 200)]
    docs = [["short"], [], items[0], [*items[0], "more"]]
    for item in items[1:]:
        for damage in (0, 1, 2, 5, len(item) // 2):
            copy = list(item)
            for k in rng.choice(len(copy), min(damage, len(copy)), replace=False):
                copy[k] = word()
            docs.append([word() for _ in range(rng.integers(2000))] + copy + [word() for _ in range(50)])
    # An item of three words is looked for as it is, also inside longer documents.
    docs.append([*items[1], "between", *items[0], *items[1]])
    shingles = lambda w, size: {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))}
    share = lambda doc, item, size: len(shingles(doc, size) & shingles(item, size)) / len(shingles(item, size))
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if share(doc, item, min(5, len(item))) >= 0.8}
    assert {(3, 0), (len(docs) - 1, 0), (len(docs) - 1, 1)} <= expected
    left = spark.createDataFrame([(d, "  ".join(w).upper()) for d, w in enumerate(docs)] + [(900, None)], "doc_id long, text string")
    right = spark.createDataFrame([(i, "\n".join(w)) for i, w in enumerate(items)] + [(901, None), (902, " ")], "item_id int, text string")
    for block in (2, 1000):
        got = [(r["doc_id"], r["item_id"]) for r in find_contained_items(left, right, items_per_block=block).collect()]
        assert sorted(got) == sorted(expected)
    assert find_contained_items(left, right.limit(0)).count() == 0
    assert find_contained_items(left.limit(0), right).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(5)
    parts = {"en": "the and ing ion er st th wh ea", "fr": "le que ou eux é è ai tion oi", "de": "der sch ung ei ä ö ch tz pf"}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang].split(), rng.integers(1, 4))) for _ in range(40))
    rows = [(k, text(lang), lang) for k, lang in enumerate(rng.choice(list(parts), 600))]
    truth = {k: lang for k, _, lang in rows}
    rows += [(1001, None, "en"), (1002, "123 %% !", "fr"), (1003, "", None), (None, text("de"), None), (1004, text("fr") * 300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    assert len(got) == len(rows)
    held_out = [r for k, r in got.items() if k in truth and r["held_out"]]
    assert 80 < len(held_out) < 160
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held_out]) > 0.97
    assert np.mean([r["score"] for r in held_out]) > 0.9
    assert [got[k]["lang_pred"] for k in (1001, 1002, 1003, None, 1004)] == ["und", "und", "und", "de", "fr"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    unlabelled = identify_languages(docs.limit(0)).collect() + identify_languages(docs.where("doc_id = 1004")).collect()
    assert [r["lang_pred"] for r in unlabelled] == ["und"]


def test_copies_and_columns_of_the_same_names(spark):
    """Copies of one text don't crowd out the other language, and older predictions are replaced."""
    rows = [(f"wat een mooie dag {k}", "nl") for k in range(40)] + [(f"what a lovely day {k}", "en") for k in range(40)] + [("what a lovely day 7", "en")] * 500
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "'old' as lang_pred", "7 as Score")
    got = predict_language(docs, train_language_model(docs))
    assert got.columns == ["text", "lang", "lang_pred", "score"]
    assert got.where("lang_pred = lang and score <= 1").count() == len(rows)
