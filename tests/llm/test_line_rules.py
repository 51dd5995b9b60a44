"""Which lines are taken for page furniture. All lines are made up for the tests."""

from tidemark.llm.quality import judge_documents

PROSE = ["The catalog in the library is old.", "Her blog in March covered the design in detail.", "To read more books, he moved to the city.",
         "\u0915\u093f\u0924\u093e\u092c " * 100 + "\u0964", "word " * 100 + "end."]
FURNITURE = ["Read more", "Sign in | Sign up", "Click here to read more.", "\u00a9 2024 Example. All rights reserved.", "Privacy policy - Terms of use", "Home | News | Sport | Money",
             "entry " * 100]


def test_lines_fall_for_their_structure(spark):
    filler = "\n".join(f"Sentence number {i} says something of its own, at some length." for i in range(200))
    rows = [(i, f"{line}\n{filler}") for i, line in enumerate(PROSE + FURNITURE)]
    judged = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [judged[i].clean_text == text for i, text in rows] == [True] * len(PROSE) + [False] * len(FURNITURE)
