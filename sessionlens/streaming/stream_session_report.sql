-- include: session_report_all_tasks
