from crystal_screen.llm.cli import main

main()
