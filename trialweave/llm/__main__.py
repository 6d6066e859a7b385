"""``python -m trialweave.llm``: run a corpus job on a data folder."""

import sys

from trialweave.cli import run_command
from trialweave.llm import queries

JOBS = (
    queries.judge_documents,
    queries.score_documents,
    queries.predict_languages,
    queries.find_looping_text,
    queries.list_collocations,
    queries.scan_for_secrets,
    queries.remove_repeated_passages,
    queries.find_benchmark_leaks,
    queries.group_similar_documents,
    queries.format_conversations,
    queries.export_token_ids,
    queries.pack_documents,
)

if __name__ == "__main__":
    sys.exit(
        run_command(
            "trialweave.llm",
            "Prepare a text corpus for training.",
            {job.__name__: job for job in JOBS},
        )
    )
