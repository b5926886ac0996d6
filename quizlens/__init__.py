"""quizlens: exam-practice analytics and document clustering as Spark DataFrame jobs.

The package turns raw answer logs and question bank exports into mistake counts,
topic reports and topic indexes; counts and weighs words; clusters sparse
TF-IDF vectors by cosine similarity and dense points by Euclidean distance;
keeps results in keyed tables; and moves mail records through a queue with
Structured Streaming.

Layout:
    functions/  column expressions (parsing, tokenizing, vector text)
    sources/    readers, writers, keyed tables and iteration history
    operators/  DataFrame-in, DataFrame-out operators
    plans/      whole jobs over a folder of tables, and the clustering loops
    streaming/  queue publishing and incremental jobs
"""

__version__ = "0.1.0"
