-- include: session_rollup
