"""Operators with Python code run on workers that cannot import the package."""

import os
import subprocess
import sys
import tempfile
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {root!r})
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
    from snapdiff.llm import bpe, phrases, quality_rules, token_alignment, toxicity
    docs = spark.createDataFrame([(k, "en", "new york is big. " * 9) for k in range(4)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    print("aligned", token_alignment.link_strength(docs).where("n_links > 0").count())
    print("judged", quality_rules.judged_documents(docs, labels).count())
    print("phrases", [r["phrase"] for r in phrases.collocations(docs, threshold=20).collect()])
    coded = bpe.decode_tokens(bpe.encode_texts(docs, bpe.load_vocabulary()), bpe.load_vocabulary())
    print("coded", coded.first()["decoded"][:24])
    model = toxicity.fit(docs, labels.withColumnRenamed("quality", "toxic"))
    print("scored", toxicity.without_toxic(docs, model).count())
    spark.stop()
    """
)


def test_operators_run_without_the_package_on_workers():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=ROOT)], cwd=tempfile.mkdtemp(prefix="snapdiff-elsewhere-"), env=env,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "aligned 4\njudged 4\nphrases ['new york is big']\ncoded new</w> york</w> is</w> \nscored" in out.stdout
