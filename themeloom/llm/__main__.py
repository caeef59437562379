"""Run a corpus job from the command line."""

from themeloom.cli import main
from themeloom.llm import jobs

JOBS = (
    *(jobs.quality_scores, jobs.url_verdicts, jobs.periodic_runs),
    *(jobs.document_sketches, jobs.benchmark_containment),
    *(jobs.exact_duplicates, jobs.near_duplicate_groups, jobs.repeated_passages),
    *(jobs.embedding_duplicates, jobs.whitened_embeddings),
    *(
        jobs.source_mix,
        jobs.chat_examples,
        jobs.bpe_round_trip,
        jobs.shard_assignment,
        jobs.shard_export,
    ),
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
