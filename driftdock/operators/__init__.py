"""DataFrame-to-DataFrame transformations. None of them writes to a dataset.

A message passes through these steps. Each preserves every row and adds columns.

==================  ======================  ===================================================
Output              Step                    Added columns
==================  ======================  ===================================================
messages            a source                ``seq``, ``payload``
envelopes           ``extract_table_name``  ``message``, ``table_name``, ``error``
records             ``parse_envelope``      ``members``, ``has_plain_keys``, ``location``
events              ``infer_event_schema``  ``fields``, ``signature``, ``cells``, ``is_plain``
matched             ``match_columns``       ``table_exists``, ``unsettled``
validated           ``validate_events``     ``route``, ``doubtful``, ``accepted``, ``reason``
accepted            ``coerce_values``       ``conformed``, which ``to_typed_rows`` flattens
==================  ======================  ===================================================

Throughout the library, a parameter named after one of these outputs expects that step's rows.
"""
