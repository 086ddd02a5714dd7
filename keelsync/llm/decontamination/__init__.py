"""Detection of verbatim or paraphrased benchmark items in a corpus."""
