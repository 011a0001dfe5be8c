"""``DataFrame -> DataFrame`` building blocks that the jobs in ``rowforge.plans`` compose."""
