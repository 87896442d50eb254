import base64
import json
from time import perf_counter

from clickscope.llm import secret_scan
from tests.llm.rows import documents


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


# Keys and tokens below are made up for the tests; their numbers mean nothing.
KEY = der(0x30, der(2, b"\0"), *(der(2, bytes([i + 1] * 40)) for i in range(8)))
PUBLIC = der(0x30, der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(3, b"\0" * 60))
part = lambda x: base64.urlsafe_b64encode(x).decode().rstrip("=")
TOKEN = f"{part(json.dumps({'alg': 'HS256'}).encode())}.{part(json.dumps({'sub': 'nobody'}).encode())}.{part(b'signature')}"


def kinds(text):
    return [(k, text[a:b]) for a, b, k in secret_scan.find_secrets(text)]


def test_long_runs_take_linear_time():
    # Made up for the test: text that starts a token at every third character.
    started = perf_counter()
    assert secret_scan.find_secrets("eyJ" * 350_000) == []
    assert secret_scan.find_secrets("eyJa." * 200_000) == []
    assert perf_counter() - started < 5


def test_base_patterns():
    # Made-up credentials.
    assert kinds('x "Password" : "hunter22!" y') == [("assign", 'Password" : "hunter22')]
    assert kinds("token=abc api_key=abcdef APIKEY: 123456") == [("assign", "api_key=abcdef"), ("assign", "APIKEY: 123456")]
    assert kinds("secret:token:abcdefg") == [] and kinds("paſſword=abcdefg Key") == []
    assert kinds("AKIA" + "Q" * 16) == [("access", "AKIA" + "Q" * 16)] and kinds("AKIA" + "Q" * 15) == []
    assert kinds("g" + "0a" * 12 + "A") == [("hex", "0a" * 12)] and kinds("a" * 23) == []


def test_structures_are_confirmed():
    for data in (KEY, PUBLIC):
        text = base64.b64encode(data).decode()
        assert kinds(f"see {text} there") == [("encoded_key", text)]
        assert ("encoded_key", data.hex().upper()) in kinds(data.hex().upper())
        assert kinds(base64.b64encode(data[:-1]).decode()) == []  # lengths no longer fit
    body = base64.encodebytes(KEY).decode()
    assert "private_key" in [k for k, _ in kinds(f"-----BEGIN RSA PRIVATE KEY-----\n{body}-----END RSA PRIVATE KEY-----")]
    assert kinds(f"bearer {TOKEN}") == [("signed_token", TOKEN)]
    assert kinds("eyJub25lIjoxfQ.eyJhIjoxfQ.abc") == []  # no algorithm in its header


def test_common_private_key_files():
    # Made-up keys in the layouts of common tools.
    field = lambda x: len(x).to_bytes(4, "big") + x
    openssh = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + b"\0\0\0\1" + field(b"p" * 51) + field(b"s" * 136)
    encrypted = der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")), der(0x30)), der(4, b"x" * 64))
    armour = lambda name, data, head="": f"-----BEGIN {name}-----\n{head}{base64.encodebytes(data).decode()}-----END {name}-----"
    headed = armour("RSA PRIVATE KEY", b"x" * 64, "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n")
    for text in (armour("OPENSSH PRIVATE KEY", openssh), armour("ENCRYPTED PRIVATE KEY", encrypted), headed):
        for written in (text, text.replace("\n", "\\n")):
            assert ("private_key", written) in kinds(f"see {written} there")
        encoded = base64.b64encode(text.encode()).decode()
        assert kinds(f"see {encoded} there") == [("encoded_key", encoded)]
    assert kinds(armour("OPENSSH PRIVATE KEY", openssh[:-1])) == []


def test_scan(spark):
    docs = documents(spark, [None, "", "é token=abcdef", "a" * 300000, "token=abcdef", "token=abcdef"])
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan(docs).collect()}
    assert got == {0: [], 1: [], 2: [(2, 14, "assign")], 3: [(0, 300000, "hex")], 4: [(0, 12, "assign")], 5: [(0, 12, "assign")]}
    assert secret_scan.scan(docs.limit(0)).count() == 0
