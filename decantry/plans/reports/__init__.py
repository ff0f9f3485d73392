"""Reports on the migrated data model.

``data_dir`` may point to a loaded target, or to an extract to preview a report before loading.
"""
