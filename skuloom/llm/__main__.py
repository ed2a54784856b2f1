"""Command-line entry point: ``python -m skuloom.llm JOB DATA_DIR [options]``."""

from skuloom.__main__ import main
from skuloom.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.personal_data,
    jobs.quality_report,
    jobs.toxicity_scores,
    jobs.dedup_lines,
    jobs.near_duplicate_groups,
    jobs.benchmark_leaks,
    jobs.chat_texts,
    jobs.bpe_round_trip,
    jobs.pack_tokens,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.mix_summary,
    jobs.mixed_documents,
    jobs.dataset_manifest,
    jobs.verify_dataset,
    jobs.release_changes,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
