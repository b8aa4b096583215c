"""Registry of the corpus jobs available from the command line, keyed by name."""

from demarc.llm.conversations import conversation_repair
from demarc.llm.decontamination import benchmark_leaks
from demarc.llm.filter_audit import filter_interactions
from demarc.llm.licences import licence_report
from demarc.llm.mixing import source_mix
from demarc.llm.personal_data import personal_data_report
from demarc.llm.quality import quality_report
from demarc.llm.secret_scan import secret_report
from demarc.llm.similarity import similar_documents
from demarc.llm.token_files import token_export
from demarc.llm.toxicity import toxicity_scores
from demarc.llm.url_filter import url_verdicts
from demarc.llm.warc import page_archive

_JOBS = (
    url_verdicts,
    page_archive,
    quality_report,
    toxicity_scores,
    personal_data_report,
    secret_report,
    licence_report,
    filter_interactions,
    conversation_repair,
    similar_documents,
    benchmark_leaks,
    source_mix,
    token_export,
)

JOBS = {job.__name__: job for job in _JOBS}
