"""Production settings shared by the corpus jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatstar.llm.mixing import ANY, MixConfig
from flatstar.llm.tokens.packing import PackingConfig

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING = PackingConfig(end_id=2, length=4096)

# Target weights by domain, then by language. Sources are weighted equally so that large ones can't dominate.
MIX_WEIGHTS = {("articles",): 5, ("long_form",): 3, ("short_form",): 2, (ANY, "en"): 3}
TRAINING_MIX = MixConfig(MIX_WEIGHTS, share=1.0, max_epochs=2, seed=1)
# Without upsampling, a mix can approach its target weights only by downsampling. Drop as many tokens as exceed
# their targets, up to 25% of the corpus.
SINGLE_EPOCH_MIX = MixConfig(
    MIX_WEIGHTS, share=0.75, max_epochs=1, seed=1, keep_balanced=True
)


def mix_levels() -> dict[str, Column]:
    """Return the columns of the mix hierarchy. Documents have no domain, so it is derived from their byte length."""
    num_bytes = F.octet_length("text")
    domain = (
        F.when(num_bytes >= 10_000, "long_form")
        .when(num_bytes >= 1000, "articles")
        .otherwise("short_form")
    )
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
