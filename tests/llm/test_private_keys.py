"""Private keys go as a whole. All keys here are made up for the tests."""

from pyspark.sql import functions as F

from trendhouse.llm.secret_scan import find_secrets, masked


def test_the_key_goes_with_its_header(spark):
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIEow+/" * 8] * 3 + ["Zm9vYmFy=="]
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    body = "\n".join(lines)
    hidden = {
        f"a {begin}\n{body}\n{end} b": "a [secret] b",
        f"a {begin} {' '.join(lines)} {end} b": "a [secret] b",
        f"a {begin}\n{fields}{body}\n{end}\nb": "a [secret]\nb",
        f"a {begin}\n{body}\n\nThe text goes on - here.": "a [secret]\n\nThe text goes on - here.",
        f"a {begin}\n{fields}{body}": "a [secret]",
        f"a {begin}\n{body}\n-----EN": "a [secret]\n-----EN",
        'key = "' + begin + "\\n" + "\\n".join(lines) + '"; go()': 'key = "[secret]"; go()',
        f"a {begin}\n" + "\n".join(lines[:1] * 20000) + f"\n{end} b": "a [secret] b",
        f"a {begin}\n" + "\n".join(lines[:1] * 20000): "a [secret]",
        f"It starts with {begin} and so on.": "It starts with [secret] and so on.",
    }
    df = spark.createDataFrame(list(enumerate(hidden)), "doc_id long, text string")
    found = find_secrets(df).select("row.doc_id", masked(F.col("text"), F.col("spans")).alias("safe"))
    assert [r.safe for r in found.orderBy("doc_id").collect()] == list(hidden.values())
