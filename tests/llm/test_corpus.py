import random

import regex
from pyspark.sql.functions import col

from haulsheet.llm.corpus import split_words
from tests.llm.support import collect_by_doc_id, documents


def test_split_words_matches_reference_regex_on_plain_text_and_special_characters(
    spark,
):
    rng = random.Random(1)
    texts = [
        f"{chr(codepoint)}Ab{chr(codepoint)}c, d.{chr(codepoint)}"
        for codepoint in range(0x250)
    ]
    for alphabet in ("aBÉß9 ,.", "aBÉß9 ,.-_\t\n汉🙂"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(300)
        ]
    words_df = documents(spark, texts).withColumn("words", split_words(col("text")))
    expected = (regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts)
    assert collect_by_doc_id(words_df, "words") == dict(enumerate(expected))
