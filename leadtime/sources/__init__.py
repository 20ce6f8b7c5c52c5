"""Raw file readers and result storage that lets interrupted jobs be rerun safely."""
