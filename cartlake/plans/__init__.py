"""Lake layout, layer runs and the full refresh, runnable jobs and their reference SQL."""
