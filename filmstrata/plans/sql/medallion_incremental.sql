-- However many runs took the documents in, the lists are those of one run over all of them.
{{medallion_run}}
